-- Per metric (as stored) and UTC day: rows, valid values and their min, max and mean.
WITH m AS (
  SELECT metric, CAST(timezone('UTC', logged_at) AS DATE) AS day,
         -- DuckDB's isnan misses NaNs with a sign bit; their text form is always 'nan' or '-nan'.
         CASE WHEN value IS NOT NULL AND CAST(value AS VARCHAR) NOT ILIKE '%nan%' THEN value END AS valid
  FROM run_metrics
)
SELECT metric, day,
       count(*) AS n_rows,
       count(valid) AS n_valid,
       min(valid) AS min_value,
       max(valid) AS max_value,
       avg(valid) AS avg_value
FROM m
GROUP BY 1, 2
