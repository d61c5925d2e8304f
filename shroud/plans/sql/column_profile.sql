-- Per profiles column: type, rows, NULLs, exact distinct non-NULL values, longest text.
SELECT 'person_id' AS column_name, 'bigint' AS data_type, count(*) AS n_rows, count(*) - count(person_id) AS n_null, count(DISTINCT person_id) AS n_distinct, CAST(NULL AS INTEGER) AS max_length FROM profiles
UNION ALL SELECT 'full_name' AS column_name, 'string' AS data_type, count(*) AS n_rows, count(*) - count(full_name) AS n_null, count(DISTINCT full_name) AS n_distinct, CAST(max(length(full_name)) AS INTEGER) AS max_length FROM profiles
UNION ALL SELECT 'email' AS column_name, 'string' AS data_type, count(*) AS n_rows, count(*) - count(email) AS n_null, count(DISTINCT email) AS n_distinct, CAST(max(length(email)) AS INTEGER) AS max_length FROM profiles
UNION ALL SELECT 'address' AS column_name, 'string' AS data_type, count(*) AS n_rows, count(*) - count(address) AS n_null, count(DISTINCT address) AS n_distinct, CAST(max(length(address)) AS INTEGER) AS max_length FROM profiles
UNION ALL SELECT 'ssn' AS column_name, 'string' AS data_type, count(*) AS n_rows, count(*) - count(ssn) AS n_null, count(DISTINCT ssn) AS n_distinct, CAST(max(length(ssn)) AS INTEGER) AS max_length FROM profiles
UNION ALL SELECT 'phone' AS column_name, 'string' AS data_type, count(*) AS n_rows, count(*) - count(phone) AS n_null, count(DISTINCT phone) AS n_distinct, CAST(max(length(phone)) AS INTEGER) AS max_length FROM profiles
UNION ALL SELECT 'salary' AS column_name, 'double' AS data_type, count(*) AS n_rows, count(*) - count(salary) AS n_null, count(DISTINCT salary) AS n_distinct, CAST(NULL AS INTEGER) AS max_length FROM profiles
UNION ALL SELECT 'birth_date' AS column_name, 'date' AS data_type, count(*) AS n_rows, count(*) - count(birth_date) AS n_null, count(DISTINCT birth_date) AS n_distinct, CAST(NULL AS INTEGER) AS max_length FROM profiles
UNION ALL SELECT 'country' AS column_name, 'string' AS data_type, count(*) AS n_rows, count(*) - count(country) AS n_null, count(DISTINCT country) AS n_distinct, CAST(max(length(country)) AS INTEGER) AS max_length FROM profiles
UNION ALL SELECT 'created_at' AS column_name, 'timestamp' AS data_type, count(*) AS n_rows, count(*) - count(created_at) AS n_null, count(DISTINCT created_at) AS n_distinct, CAST(NULL AS INTEGER) AS max_length FROM profiles
UNION ALL SELECT 'updated_at' AS column_name, 'timestamp' AS data_type, count(*) AS n_rows, count(*) - count(updated_at) AS n_null, count(DISTINCT updated_at) AS n_distinct, CAST(NULL AS INTEGER) AS max_length FROM profiles
