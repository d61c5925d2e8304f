-- The landed table after a drain and a rerun on the same checkpoint: each message once per delivery.
SELECT decode("key") AS "key", decode("value") AS "value", topic, "partition", "offset", "timestamp", timestampType
FROM raw_messages
