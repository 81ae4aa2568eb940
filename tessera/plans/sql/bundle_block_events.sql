-- One row per block with its governance events of both logs, sorted by log index.
WITH e AS (
  SELECT DISTINCT ON (block_number, log_index) * FROM (
    SELECT block_number, log_index, block_time, kind, dao_address FROM space_events
    UNION ALL
    SELECT block_number, log_index, block_time, kind, dao_address FROM membership_events)
)
SELECT block_number, max(block_time) AS block_time,
  list({'log_index': log_index, 'kind': kind, 'dao_address': dao_address} ORDER BY log_index) AS events
FROM e GROUP BY block_number
