-- Space creations typed by a plugin of the same DAO in the same block (governance first, smallest log index).
WITH e AS (SELECT DISTINCT ON (block_number, log_index) * FROM space_events),
c AS (SELECT * FROM e WHERE kind = 'space_created'),
p AS (
  SELECT *, row_number() OVER (PARTITION BY block_number, dao_address, kind ORDER BY log_index) AS rn
  FROM e WHERE kind IN ('governance_plugin_created', 'personal_plugin_created')
),
g AS (SELECT * FROM p WHERE rn = 1 AND kind = 'governance_plugin_created'),
q AS (SELECT * FROM p WHERE rn = 1 AND kind = 'personal_plugin_created')
SELECT c.block_number, c.log_index, c.dao_address, c.space_address,
  CASE WHEN g.block_number IS NOT NULL THEN 'Public' ELSE 'Personal' END AS type,
  CASE WHEN g.block_number IS NOT NULL THEN g.plugin_address ELSE q.plugin_address END AS plugin_address,
  CASE WHEN g.block_number IS NOT NULL THEN g.main_voting_address ELSE q.main_voting_address END AS main_voting_address,
  CASE WHEN g.block_number IS NOT NULL THEN g.member_access_address ELSE q.member_access_address END AS member_access_address,
  CASE WHEN g.block_number IS NOT NULL THEN g.personal_admin_address ELSE q.personal_admin_address END AS personal_admin_address,
  CASE WHEN g.block_number IS NOT NULL THEN g.initial_editor ELSE q.initial_editor END AS initial_editor
FROM c
LEFT JOIN g ON g.block_number = c.block_number AND g.dao_address = c.dao_address
LEFT JOIN q ON q.block_number = c.block_number AND q.dao_address = c.dao_address
WHERE g.block_number IS NOT NULL OR q.block_number IS NOT NULL
