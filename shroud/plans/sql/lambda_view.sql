-- Typed batch history and parsed live rows by column name, duplicates kept.
WITH c AS (
  SELECT source_file, line_number,
         NULLIF(regexp_replace(id, '^\s+|\s+$', '', 'g'), '') AS id_t,
         NULLIF(regexp_replace("timestamp", '^\s+|\s+$', '', 'g'), '') AS ts_t,
         NULLIF(regexp_replace(value, '^\s+|\s+$', '', 'g'), '') AS v_t,
         NULLIF(regexp_replace(category, '^\s+|\s+$', '', 'g'), '') AS c_t,
         NULLIF(regexp_replace(is_active, '^\s+|\s+$', '', 'g'), '') AS a_t
  FROM landing_records
), t AS (
  SELECT *,
    CASE WHEN regexp_full_match(ts_t, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
         THEN TRY_CAST(CASE WHEN regexp_matches(ts_t, '(Z|[+-]\d{2}:\d{2})$') THEN ts_t ELSE ts_t || 'Z' END AS TIMESTAMPTZ)
    END AS event_time,
    CASE WHEN regexp_full_match(v_t, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(v_t AS DOUBLE) END AS value,
    upper(c_t) AS category,
    CASE WHEN lower(a_t) IN ('true', '1', 'yes') THEN true WHEN lower(a_t) IN ('false', '0', 'no') THEN false END AS is_active
  FROM c
), typed AS (
  SELECT source_file, line_number, id_t AS id, event_time, value, category, is_active,
         list_filter([CASE WHEN ts_t IS NOT NULL AND event_time IS NULL THEN 'event_time' END,
                      CASE WHEN v_t IS NOT NULL AND value IS NULL THEN 'value' END,
                      CASE WHEN a_t IS NOT NULL AND is_active IS NULL THEN 'is_active' END], lambda x: x IS NOT NULL) AS bad_columns
  FROM t
),
parsed AS (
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
SELECT 'batch' AS origin, id, event_time, value, category, is_active FROM typed
UNION ALL
SELECT 'stream' AS origin, id, event_time, value, upper(regexp_replace(category, '^\s+|\s+$', '', 'g')) AS category, is_active
FROM parsed
