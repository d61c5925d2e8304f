-- After every file is landed, the same rows as landing everything at once.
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
)
SELECT id, event_time, value, category, is_active, source_file, line_number,
       CAST(timezone('UTC', event_time) AS DATE) AS event_date
FROM typed WHERE id IS NOT NULL AND len(bad_columns) = 0
