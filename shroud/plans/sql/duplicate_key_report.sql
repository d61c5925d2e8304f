-- Key values held by two or more rows, per table, with the number of distinct whole rows.
SELECT 'profiles' AS table_name, CAST("person_id" AS VARCHAR) AS key_text, count(*) AS n_rows,
       count(DISTINCT profiles) AS n_distinct_rows, count(DISTINCT profiles) > 1 AS conflicting
FROM profiles WHERE "person_id" IS NOT NULL GROUP BY "person_id" HAVING count(*) > 1
UNION ALL
SELECT 'landing_records' AS table_name, CAST("id" AS VARCHAR) AS key_text, count(*) AS n_rows,
       count(DISTINCT landing_records) AS n_distinct_rows, count(DISTINCT landing_records) > 1 AS conflicting
FROM landing_records WHERE "id" IS NOT NULL GROUP BY "id" HAVING count(*) > 1
UNION ALL
SELECT 'profile_changes' AS table_name, CAST("change_id" AS VARCHAR) AS key_text, count(*) AS n_rows,
       count(DISTINCT profile_changes) AS n_distinct_rows, count(DISTINCT profile_changes) > 1 AS conflicting
FROM profile_changes WHERE "change_id" IS NOT NULL GROUP BY "change_id" HAVING count(*) > 1
UNION ALL
SELECT 'api_responses' AS table_name, CAST("request_id" AS VARCHAR) AS key_text, count(*) AS n_rows,
       count(DISTINCT api_responses) AS n_distinct_rows, count(DISTINCT api_responses) > 1 AS conflicting
FROM api_responses WHERE "request_id" IS NOT NULL GROUP BY "request_id" HAVING count(*) > 1
UNION ALL
SELECT 'raw_messages' AS table_name, CAST("topic" AS VARCHAR) || '|' || CAST("partition" AS VARCHAR) || '|' || CAST("offset" AS VARCHAR) AS key_text, count(*) AS n_rows,
       count(DISTINCT raw_messages) AS n_distinct_rows, count(DISTINCT raw_messages) > 1 AS conflicting
FROM raw_messages WHERE "topic" IS NOT NULL AND "partition" IS NOT NULL AND "offset" IS NOT NULL GROUP BY "topic", "partition", "offset" HAVING count(*) > 1
