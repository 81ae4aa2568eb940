-- Per block: distinct logs, logs of the two busiest contracts, last log index and cursor, lag to the newest block.
WITH l AS (SELECT DISTINCT ON (block_number, log_index) * FROM action_logs),
c AS (SELECT address FROM l GROUP BY address ORDER BY count(*) DESC, address LIMIT 2),
m AS (SELECT max(block_time) AS newest FROM action_logs)
SELECT block_number, max(block_time) AS block_time, count(*) AS logs,
  count(*) FILTER (WHERE address IN (SELECT address FROM c)) AS tracked_logs,
  max(log_index) AS last_log_index, arg_max(cursor, log_index) AS last_cursor,
  CAST(epoch(any_value(m.newest)) - epoch(max(block_time)) AS BIGINT) AS lag_seconds
FROM l, m GROUP BY block_number
