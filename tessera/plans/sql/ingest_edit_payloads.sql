-- Per distinct cid: whether the content is UTF-8 JSON of an object with an ops array, and its op counts.
WITH p AS (SELECT DISTINCT ON (cid) cid, try(decode(content)) AS txt FROM payloads),
j AS (
  SELECT cid, txt,
    coalesce(txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT' AND json_type(txt, '$.ops') = 'ARRAY', false) AS ok
  FROM p
)
SELECT cid, NOT ok AS is_errored,
  CASE WHEN ok THEN json_extract_string(txt, '$.id') END AS edit_id,
  CASE WHEN ok THEN json_extract_string(txt, '$.name') END AS name,
  CASE WHEN ok THEN CAST(json_array_length(txt, '$.ops') AS INTEGER) END AS op_count,
  CASE WHEN ok THEN CAST(len(list_filter(json_extract_string(txt, '$.ops[*].type'), lambda x: x = 'UPDATE_ENTITY')) AS INTEGER) END AS update_ops,
  CASE WHEN ok THEN CAST(len(list_filter(json_extract_string(txt, '$.ops[*].type'), lambda x: x = 'CREATE_RELATION')) AS INTEGER) END AS relation_ops
FROM j
