-- One change per address element; editor adds in the block creating their space also add a member.
WITH se AS (SELECT DISTINCT ON (block_number, log_index) * FROM space_events),
created AS (
  SELECT DISTINCT c.block_number, c.dao_address FROM se c
  WHERE c.kind = 'space_created' AND EXISTS (
    SELECT 1 FROM se p WHERE p.block_number = c.block_number AND p.dao_address = c.dao_address
      AND p.kind IN ('governance_plugin_created', 'personal_plugin_created'))
),
me AS (SELECT DISTINCT ON (block_number, log_index) * FROM membership_events),
x AS (
  SELECT block_number, log_index, dao_address, kind, unnest(addresses) AS address,
         generate_subscripts(addresses, 1) - 1 AS element_index FROM me
),
rows AS (
  SELECT block_number, log_index, CAST(element_index AS INTEGER) AS element_index,
    CASE WHEN kind IN ('initial_editors_added', 'editor_added', 'editor_removed') THEN 'editor' ELSE 'member' END AS role,
    dao_address, lower(address) AS address,
    CASE WHEN suffix(kind, '_removed') THEN 'remove' ELSE 'add' END AS change
  FROM x
)
SELECT * FROM rows
UNION ALL
SELECT r.block_number, r.log_index, r.element_index, 'member', r.dao_address, r.address, 'add'
FROM rows r JOIN created c ON c.block_number = r.block_number AND c.dao_address = r.dao_address
WHERE r.role = 'editor' AND r.change = 'add'
