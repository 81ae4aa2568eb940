-- Trust events (each position once) whose source is canonical.
WITH RECURSIVE e AS (SELECT DISTINCT ON (block_number, log_index) * FROM topology_events),
root AS (
  SELECT space_id AS root FROM e WHERE kind IN ('verified', 'related', 'subtopic')
  GROUP BY space_id ORDER BY count(*) DESC, space_id LIMIT 1
),
edges AS (SELECT DISTINCT space_id AS source, target_space_id AS target FROM e WHERE kind IN ('verified', 'related')),
canon(space_id) AS (
  SELECT root FROM root
  UNION
  SELECT ed.target FROM canon c JOIN edges ed ON ed.source = c.space_id
)
SELECT block_number, log_index, kind, space_id, target_space_id, topic_id
FROM e WHERE kind IN ('verified', 'related', 'subtopic') AND space_id IN (SELECT space_id FROM canon)
