-- Space and trust events, each position once, numbered in chain order.
WITH e AS (
  SELECT DISTINCT ON (block_number, log_index) * FROM topology_events
  WHERE kind IN ('space_created', 'verified', 'related', 'subtopic')
)
SELECT block_number, log_index, row_number() OVER (ORDER BY block_number, log_index) AS seq,
  kind, space_id, topic_id, target_space_id
FROM e
