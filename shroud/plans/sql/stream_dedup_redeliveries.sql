-- Each (topic, partition, offset) once; copies are byte-equal.
SELECT DISTINCT topic, "partition", "offset", decode("key") AS "key", decode("value") AS "value", "timestamp", timestampType
FROM raw_messages
