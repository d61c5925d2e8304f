-- The decoded envelope stream opened from a spec: every message, redeliveries kept.
SELECT decode("key") AS "key", decode("value") AS "value", topic, "partition", "offset", "timestamp", timestampType
FROM raw_messages
