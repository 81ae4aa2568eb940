-- Each declared property: the last declaration of the first declaring edit in chain order.
WITH e AS (
  SELECT DISTINCT ON (block_number, log_index) block_number, log_index, ops FROM edits
), o AS (
  SELECT block_number, log_index, unnest(ops) AS op, generate_subscripts(ops, 1) - 1 AS op_index FROM e
), d AS (
  SELECT lower(hex(op.id)) AS x, op.data_type AS dt, block_number, log_index, op_index FROM o
  WHERE op.kind = 'CREATE_PROPERTY' AND octet_length(op.id) = 16 AND op.data_type BETWEEN 0 AND 5
), r AS (
  SELECT *, row_number() OVER (PARTITION BY x ORDER BY block_number, log_index, op_index DESC) AS rn FROM d
)
SELECT
  substr(x, 1, 8) || '-' || substr(x, 9, 4) || '-' || substr(x, 13, 4) || '-' || substr(x, 17, 4) || '-' || substr(x, 21, 12) AS id,
  ['String', 'Number', 'Boolean', 'Time', 'Point', 'Relation'][dt + 1] AS data_type,
  block_number AS declared_block, log_index AS declared_log_index
FROM r WHERE rn = 1
