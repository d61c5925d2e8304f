-- Every message with key and value bytes read as UTF-8 text.
SELECT decode("key") AS "key", decode("value") AS "value", topic, "partition", "offset", "timestamp", timestampType
FROM raw_messages
