-- Each message with its sender's country at the time of the event: the payloads are typed as in
-- stream_parse_payload, the versions are those of profile_history.
WITH parsed AS (
  -- Every message with its JSON payload typed strictly: a field of the wrong JSON kind is NULL.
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
), history AS (
  -- Each person's versions in time: the profile first, then one change per moment, however late it arrived.
  WITH kept AS (
    SELECT DISTINCT ON (person_id, changed_at) * FROM profile_changes WHERE person_id IS NOT NULL
    ORDER BY person_id, changed_at, change_id DESC
  ), versions AS (
    SELECT CAST(NULL AS TIMESTAMPTZ) AS valid_from, person_id, full_name, email, address, ssn, phone, salary,
           birth_date, country, created_at, updated_at FROM profiles
    UNION ALL
    SELECT changed_at, person_id, full_name, email, address, ssn, phone, salary,
           birth_date, country, created_at, updated_at FROM kept
  )
  SELECT person_id, CAST(row_number() OVER w AS INTEGER) AS version, valid_from, lead(valid_from) OVER w AS valid_to,
         full_name, email, address, ssn, phone, salary, birth_date, country, created_at, updated_at
  FROM versions WINDOW w AS (PARTITION BY person_id ORDER BY valid_from NULLS FIRST)
), messages AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM parsed
  WHERE parse_ok AND event_time IS NOT NULL AND person_id IS NOT NULL
)
SELECT m.topic, m."partition", m."offset", left(sha256(CAST(m.person_id AS VARCHAR)), 16) AS person_token,
       m.event_time, m.value, h.version AS profile_version, h.country
FROM messages m LEFT JOIN history h
  ON h.person_id = m.person_id AND (h.valid_from IS NULL OR h.valid_from <= m.event_time)
 AND (h.valid_to IS NULL OR m.event_time < h.valid_to)
