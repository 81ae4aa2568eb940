-- Valid actions as votes of the registered handlers, or a reject reason.
WITH a AS (
  WITH l AS (SELECT DISTINCT ON (block_number, log_index) * FROM action_logs),
  c AS (SELECT address FROM l GROUP BY address ORDER BY count(*) DESC, address LIMIT 2),
  t AS (
    SELECT *, hex(data) AS h, CAST(octet_length(data) AS HUGEINT) AS n FROM l
    WHERE address IN (SELECT address FROM c) AND octet_length(data) >= 128
  ), d AS (
    SELECT *, CAST(('0x' || substr(h, 241, 16))::UBIGINT AS HUGEINT) AS off FROM t
  ), w AS (
    SELECT *,
      CASE WHEN off + 32 <= n THEN
        CASE WHEN substr(h, CAST(2 * off + 1 AS BIGINT), 48) = repeat('0', 48)
             THEN CAST(('0x' || substr(h, CAST(2 * off + 49 AS BIGINT), 16))::UBIGINT AS HUGEINT)
             ELSE CAST('10000000000000000000' AS HUGEINT) END
      END AS len
    FROM d
  ), x AS (
    SELECT *, lower(substr(h, 33, 32)) AS sx, lower(substr(h, 65, 32)) AS gx, lower(substr(h, 97, 32)) AS ox FROM w
  )
  SELECT block_number, log_index, block_time, tx_hash, tx_from AS sender,
    CAST(('0x' || substr(h, 1, 4))::BIGINT AS INTEGER) AS action_type,
    CAST(('0x' || substr(h, 5, 4))::BIGINT AS INTEGER) AS action_version,
    CAST(('0x' || substr(h, 31, 2))::BIGINT & 15 AS INTEGER) AS object_type,
    substr(sx, 1, 8) || '-' || substr(sx, 9, 4) || '-' || substr(sx, 13, 4) || '-' || substr(sx, 17, 4) || '-' || substr(sx, 21, 12) AS space_id,
    CASE WHEN gx <> repeat('0', 32)
         THEN substr(gx, 1, 8) || '-' || substr(gx, 9, 4) || '-' || substr(gx, 13, 4) || '-' || substr(gx, 17, 4) || '-' || substr(gx, 21, 12) END AS group_id,
    substr(ox, 1, 8) || '-' || substr(ox, 9, 4) || '-' || substr(ox, 13, 4) || '-' || substr(ox, 17, 4) || '-' || substr(ox, 21, 12) AS object_id,
    CASE WHEN len > 0 AND off + 32 + len <= n THEN unhex(substr(h, CAST(2 * (off + 32) + 1 AS BIGINT), CAST(2 * len AS BIGINT))) END AS metadata
  FROM x
), valid AS (
  SELECT * FROM a WHERE action_type = 0 AND object_type IN (0, 1)
    AND coalesce(regexp_full_match(sender, '0x[0-9a-fA-F]{40}'), false)
    AND coalesce(regexp_full_match(tx_hash, '0x[0-9a-fA-F]{64}'), false)
), v AS (
  SELECT *, CASE WHEN metadata IS NOT NULL AND octet_length(metadata) > 0
                 THEN CAST(('0x' || substr(hex(metadata), 1, 2))::BIGINT AS INTEGER) END AS first_byte FROM valid
), r AS (
  SELECT *, CASE WHEN NOT ((action_version = 1 AND action_type = 0 AND object_type = 0) OR (action_version = 1 AND action_type = 0 AND object_type = 1))
                 THEN 'UnregisteredHandler'
                 WHEN first_byte IS NULL OR first_byte > 2 THEN 'InvalidVote' END AS reject_reason FROM v
)
SELECT block_number, log_index, block_time, lower(sender) AS user_id, object_id, object_type, space_id,
  CASE WHEN reject_reason IS NULL THEN first_byte END AS vote_type, reject_reason
FROM r
