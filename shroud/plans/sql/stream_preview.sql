-- What the preview sink received: every decoded message.
SELECT decode("key") AS "key", decode("value") AS "value", topic, "partition", "offset", "timestamp", timestampType
FROM raw_messages
