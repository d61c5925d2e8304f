-- The twenty busiest sender keys (ties by key) and their share of all messages.
WITH keyed AS (SELECT decode("key") AS source_key FROM raw_messages),
counts AS (
  SELECT source_key, count(*) AS n_messages FROM keyed WHERE source_key IS NOT NULL GROUP BY source_key
)
SELECT CAST(row_number() OVER (ORDER BY n_messages DESC, source_key) AS INTEGER) AS rank,
       source_key,
       n_messages,
       n_messages / (SELECT count(*) FROM raw_messages) AS share
FROM counts
ORDER BY n_messages DESC, source_key
LIMIT 20
