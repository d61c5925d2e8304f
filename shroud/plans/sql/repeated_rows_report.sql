-- Per table: rows, distinct rows and exact repeats.
SELECT 'raw_messages' AS table_name, (SELECT count(*) FROM raw_messages) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_messages)) AS n_distinct_rows, (SELECT count(*) FROM raw_messages) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_messages)) AS n_repeats
UNION ALL
SELECT 'landing_records' AS table_name, (SELECT count(*) FROM landing_records) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM landing_records)) AS n_distinct_rows, (SELECT count(*) FROM landing_records) - (SELECT count(*) FROM (SELECT DISTINCT * FROM landing_records)) AS n_repeats
UNION ALL
SELECT 'profiles' AS table_name, (SELECT count(*) FROM profiles) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM profiles)) AS n_distinct_rows, (SELECT count(*) FROM profiles) - (SELECT count(*) FROM (SELECT DISTINCT * FROM profiles)) AS n_repeats
UNION ALL
SELECT 'profile_changes' AS table_name, (SELECT count(*) FROM profile_changes) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM profile_changes)) AS n_distinct_rows, (SELECT count(*) FROM profile_changes) - (SELECT count(*) FROM (SELECT DISTINCT * FROM profile_changes)) AS n_repeats
UNION ALL
SELECT 'api_responses' AS table_name, (SELECT count(*) FROM api_responses) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM api_responses)) AS n_distinct_rows, (SELECT count(*) FROM api_responses) - (SELECT count(*) FROM (SELECT DISTINCT * FROM api_responses)) AS n_repeats
UNION ALL
SELECT 'run_metrics' AS table_name, (SELECT count(*) FROM run_metrics) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM run_metrics)) AS n_distinct_rows, (SELECT count(*) FROM run_metrics) - (SELECT count(*) FROM (SELECT DISTINCT * FROM run_metrics)) AS n_repeats
UNION ALL
SELECT 'access_grants' AS table_name, (SELECT count(*) FROM access_grants) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM access_grants)) AS n_distinct_rows, (SELECT count(*) FROM access_grants) - (SELECT count(*) FROM (SELECT DISTINCT * FROM access_grants)) AS n_repeats
UNION ALL
SELECT 'role_members' AS table_name, (SELECT count(*) FROM role_members) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM role_members)) AS n_distinct_rows, (SELECT count(*) FROM role_members) - (SELECT count(*) FROM (SELECT DISTINCT * FROM role_members)) AS n_repeats
UNION ALL
SELECT 'quality_rules' AS table_name, (SELECT count(*) FROM quality_rules) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM quality_rules)) AS n_distinct_rows, (SELECT count(*) FROM quality_rules) - (SELECT count(*) FROM (SELECT DISTINCT * FROM quality_rules)) AS n_repeats
UNION ALL
SELECT 'alert_thresholds' AS table_name, (SELECT count(*) FROM alert_thresholds) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM alert_thresholds)) AS n_distinct_rows, (SELECT count(*) FROM alert_thresholds) - (SELECT count(*) FROM (SELECT DISTINCT * FROM alert_thresholds)) AS n_repeats
