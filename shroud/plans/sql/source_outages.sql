-- Gaps of more than a day between a source's messages, or after its last one.
WITH m AS (SELECT DISTINCT decode("key") AS source_key, "timestamp" AS t FROM raw_messages WHERE "key" IS NOT NULL),
g AS (SELECT source_key, t AS silent_from, lead(t) OVER (PARTITION BY source_key ORDER BY t) AS silent_to FROM m)
SELECT * FROM g
WHERE epoch_us(coalesce(silent_to, (SELECT max("timestamp") FROM raw_messages))) - epoch_us(silent_from) > 86400000000
