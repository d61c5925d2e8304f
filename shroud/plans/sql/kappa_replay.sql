-- The protected table rebuilt by a replay: salted digest of the payload id, masked category, typed fields; one row per delivery.
WITH parsed AS (
WITH t AS (
  SELECT topic, "partition", "offset", "timestamp" AS broker_time,
         decode("key") AS source_key, decode("value") AS v
  FROM raw_messages
), p AS (
  SELECT *, coalesce(json_type(CASE WHEN json_valid(v) THEN v END) = 'OBJECT', false) AS parse_ok FROM t
), j AS (
  -- DuckDB evaluates every CASE branch, so malformed payloads are nulled before any JSON function.
  SELECT *, CASE WHEN parse_ok THEN v END AS pj FROM p
)
SELECT topic, "partition", "offset", broker_time, source_key, parse_ok,
  CASE WHEN parse_ok AND json_type(pj, '$.id') = 'VARCHAR' THEN pj ->> '$.id' END AS id,
  CASE WHEN parse_ok AND json_type(pj, '$.timestamp') = 'VARCHAR'
        AND regexp_full_match(pj ->> '$.timestamp', '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
       THEN TRY_CAST(pj ->> '$.timestamp' AS TIMESTAMPTZ) END AS event_time,
  CASE WHEN parse_ok AND json_type(pj, '$.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       THEN CAST(pj ->> '$.value' AS DOUBLE) END AS value,
  CASE WHEN parse_ok AND json_type(pj, '$.category') = 'VARCHAR' THEN pj ->> '$.category' END AS category,
  CASE WHEN parse_ok AND json_type(pj, '$.is_active') = 'BOOLEAN' THEN CAST(pj ->> '$.is_active' AS BOOLEAN) END AS is_active,
  -- DuckDB types non-negative integers as UBIGINT; TRY_CAST keeps those in 64-bit range.
  CASE WHEN parse_ok AND json_type(pj, '$.person_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(pj ->> '$.person_id' AS BIGINT) END AS person_id,
  CASE WHEN parse_ok AND json_type(pj, '$.email') = 'VARCHAR' THEN pj ->> '$.email' END AS email,
  CASE WHEN parse_ok AND json_type(pj, '$.channel') = 'VARCHAR' THEN pj ->> '$.channel' END AS channel
FROM j
)
SELECT topic, "partition", "offset", broker_time,
       sha256('default-salt-value' || id) AS id, event_time, value,
       CASE WHEN category IS NULL OR category = '' THEN NULL ELSE repeat('X', length(category)) END AS category,
       is_active
FROM parsed
