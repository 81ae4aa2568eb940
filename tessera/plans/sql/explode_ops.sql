-- One row per op of every edit (landed copies once), with the required-id check.
WITH e AS (
  SELECT DISTINCT ON (block_number, log_index) block_number, log_index, space_id, ops FROM edits
), o AS (
  SELECT block_number, log_index, space_id, unnest(ops) AS op, generate_subscripts(ops, 1) - 1 AS op_index FROM e
), h AS (
  SELECT *, lower(hex(op.id)) AS x FROM o
)
SELECT
  block_number, log_index, CAST(op_index AS INTEGER) AS op_index, space_id, op.kind AS kind,
  CASE WHEN octet_length(op.id) = 16
       THEN substr(x, 1, 8) || '-' || substr(x, 9, 4) || '-' || substr(x, 13, 4) || '-' || substr(x, 17, 4) || '-' || substr(x, 21, 12) END AS id,
  CASE
    WHEN op.kind IS NULL OR op.kind NOT IN ('UPDATE_ENTITY', 'UNSET_ENTITY_VALUES', 'CREATE_PROPERTY', 'CREATE_RELATION',
                                            'UPDATE_RELATION', 'UNSET_RELATION_FIELDS', 'DELETE_RELATION') THEN 'UnknownKind'
    WHEN coalesce(octet_length(op.id), 0) <> 16 THEN 'InvalidId'
    WHEN op.kind = 'CREATE_RELATION' AND (coalesce(octet_length(op.entity), 0) <> 16 OR coalesce(octet_length(op.type), 0) <> 16
         OR coalesce(octet_length(op.from_entity), 0) <> 16 OR coalesce(octet_length(op.to_entity), 0) <> 16) THEN 'InvalidId'
  END AS reject_reason
FROM h
