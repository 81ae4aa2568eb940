-- Landed action logs over blocks [42000000, 44000000), each position once.
SELECT DISTINCT ON (block_number, log_index) block_number, log_index, block_time, cursor, tx_hash, tx_from, address, topics, data
FROM action_logs WHERE block_number >= 42000000 AND block_number < 44000000
