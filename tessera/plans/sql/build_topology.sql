-- Explicit edges with repeat counts and topic edges as a set, with their first block.
WITH e AS (
  SELECT DISTINCT ON (block_number, log_index) * FROM topology_events WHERE kind IN ('verified', 'related', 'subtopic')
)
SELECT space_id AS source,
  CASE WHEN kind = 'subtopic' THEN topic_id ELSE target_space_id END AS target,
  CASE WHEN kind = 'subtopic' THEN 'topic' ELSE kind END AS edge_type,
  CASE WHEN kind = 'subtopic' THEN 1 ELSE count(*) END AS occurrences,
  min(block_number) AS first_block
FROM e GROUP BY 1, 2, 3, kind
