-- Profiles projected to the columns the finance role may see.
SELECT person_id, full_name, salary, country, created_at, updated_at FROM profiles
