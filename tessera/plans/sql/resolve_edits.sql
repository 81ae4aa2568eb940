-- Each publication (position once) with its content status and op count.
WITH p AS (SELECT DISTINCT ON (cid) cid, try(decode(content)) AS txt FROM payloads),
j AS (
  SELECT cid,
    coalesce(txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT' AND json_type(txt, '$.ops') = 'ARRAY', false) AS ok,
    json_array_length(txt, '$.ops') AS n
  FROM p
),
pub AS (
  SELECT DISTINCT ON (block_number, log_index) block_number, log_index, content_uri, dao_address,
    CASE WHEN strpos(content_uri, '://') > 0 THEN substr(content_uri, strpos(content_uri, '://') + 3) ELSE content_uri END AS cid
  FROM publications
)
SELECT pub.block_number, pub.log_index, pub.content_uri, pub.dao_address,
  CASE WHEN j.cid IS NULL THEN 'pending' WHEN j.ok THEN 'ok' ELSE 'errored' END AS status,
  CASE WHEN j.ok THEN CAST(j.n AS INTEGER) END AS op_count
FROM pub LEFT JOIN j ON j.cid = pub.cid
