-- Metric values outside mean +/- 3 population standard deviations of their (normalized) metric.
WITH r AS (
  SELECT DISTINCT run_id, lower(regexp_replace(metric, '^\s+|\s+$', '', 'g')) AS metric, value, logged_at
  FROM run_metrics
  -- DuckDB's isnan misses NaNs with a sign bit; their text form is always 'nan' or '-nan'.
  WHERE value IS NOT NULL AND CAST(value AS VARCHAR) NOT ILIKE '%nan%'
),
s AS (
  SELECT metric, avg(value) - 3 * stddev_pop(value) AS lower, avg(value) + 3 * stddev_pop(value) AS upper
  FROM r GROUP BY metric
)
SELECT r.run_id, r.metric, r.value, r.logged_at, s.lower, s.upper,
       CASE WHEN r.value < s.lower THEN 'below' ELSE 'above' END AS direction
FROM r JOIN s USING (metric)
WHERE r.value < s.lower OR r.value > s.upper
