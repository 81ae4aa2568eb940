-- Publications (each position once) whose DAO address does not end in 0 or 1.
SELECT DISTINCT ON (block_number, log_index) block_number, log_index, block_time, content_uri, dao_address, plugin_address
FROM publications WHERE NOT regexp_matches(dao_address, '[01]$')
