-- One SET per value of an entity update and one DELETE per listed property of an unset.
WITH e AS (
  SELECT DISTINCT ON (block_number, log_index) block_number, log_index, space_id, ops FROM edits
), o AS (
  SELECT block_number, log_index, space_id, unnest(ops) AS op, generate_subscripts(ops, 1) - 1 AS op_index FROM e
), s AS (
  SELECT block_number, log_index, op_index, space_id, op.id AS eid, unnest(op."values") AS v,
         generate_subscripts(op."values", 1) - 1 AS value_index
  FROM o WHERE op.kind = 'UPDATE_ENTITY' AND octet_length(op.id) = 16
), d AS (
  SELECT block_number, log_index, op_index, space_id, op.id AS eid, unnest(op.properties) AS p,
         generate_subscripts(op.properties, 1) - 1 AS value_index
  FROM o WHERE op.kind = 'UNSET_ENTITY_VALUES' AND octet_length(op.id) = 16
), rows AS (
  SELECT block_number, log_index, op_index, value_index, space_id, lower(hex(eid)) AS ex, v.property AS pb, 'SET' AS op,
         v.value AS value, try(decode(v.language)) AS language,
         CASE WHEN octet_length(v.unit) = 16 THEN lower(hex(v.unit)) END AS ux
  FROM s
  UNION ALL
  SELECT block_number, log_index, op_index, value_index, space_id, lower(hex(eid)), p, 'DELETE', NULL, NULL, NULL FROM d
)
SELECT
  block_number, log_index, CAST(op_index AS INTEGER) AS op_index, CAST(value_index AS INTEGER) AS value_index, space_id,
  substr(ex, 1, 8) || '-' || substr(ex, 9, 4) || '-' || substr(ex, 13, 4) || '-' || substr(ex, 17, 4) || '-' || substr(ex, 21, 12) AS entity_id,
  substr(lower(hex(pb)), 1, 8) || '-' || substr(lower(hex(pb)), 9, 4) || '-' || substr(lower(hex(pb)), 13, 4) || '-'
    || substr(lower(hex(pb)), 17, 4) || '-' || substr(lower(hex(pb)), 21, 12) AS property_id,
  op, value, language,
  CASE WHEN ux IS NOT NULL THEN substr(ux, 1, 8) || '-' || substr(ux, 9, 4) || '-' || substr(ux, 13, 4) || '-' || substr(ux, 17, 4) || '-' || substr(ux, 21, 12) END AS unit
FROM rows WHERE octet_length(pb) = 16
