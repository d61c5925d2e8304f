-- Each clear id's digests under the old and the new salt; payload ids are JSON strings of valid objects.
WITH t AS (SELECT decode("value") AS v FROM raw_messages),
j AS (SELECT CASE WHEN coalesce(json_type(CASE WHEN json_valid(v) THEN v END) = 'OBJECT', false) THEN v END AS pj FROM t),
ids AS (
  SELECT id, true AS in_batch FROM landing_records
  UNION ALL SELECT CASE WHEN json_type(pj, '$.id') = 'VARCHAR' THEN pj ->> '$.id' END, false FROM j
)
SELECT sha256('default-salt-value' || id) AS old_id, sha256('next-salt-value' || id) AS new_id,
       bool_or(in_batch) AS in_batch, bool_or(NOT in_batch) AS in_stream
FROM ids WHERE id IS NOT NULL GROUP BY id
