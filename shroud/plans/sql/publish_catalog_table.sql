-- The managed catalog copy of the decoded envelope table.
SELECT decode("key") AS "key", decode("value") AS "value", "partition", "offset", "timestamp", timestampType, topic
FROM raw_messages
