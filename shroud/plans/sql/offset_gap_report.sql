-- Per topic partition: rows, distinct offsets, offset range, missing offsets, redeliveries, broker times.
SELECT topic, "partition",
       count(*) AS n_rows,
       count(DISTINCT "offset") AS n_offsets,
       min("offset") AS min_offset,
       max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS n_missing,
       count(*) - count(DISTINCT "offset") AS n_redelivered,
       min("timestamp") AS first_time,
       max("timestamp") AS last_time
FROM raw_messages
GROUP BY topic, "partition"
