-- One-hop trust edges: explicit edges, and an edge to each member of a referenced topic.
WITH e AS (SELECT DISTINCT ON (block_number, log_index) * FROM topology_events),
m AS (SELECT DISTINCT topic_id, space_id AS member FROM e WHERE kind = 'space_created' AND topic_id IS NOT NULL)
SELECT DISTINCT space_id AS source, target_space_id AS target, kind AS edge_type, CAST(NULL AS VARCHAR) AS topic_id
FROM e WHERE kind IN ('verified', 'related')
UNION
SELECT DISTINCT e.space_id, m.member, 'topic', e.topic_id FROM e JOIN m ON e.topic_id = m.topic_id WHERE e.kind = 'subtopic'
