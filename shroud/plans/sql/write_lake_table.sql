-- The decoded envelope read back from a table partitioned by topic (topic last).
SELECT decode("key") AS "key", decode("value") AS "value", "partition", "offset", "timestamp", timestampType, topic
FROM raw_messages
