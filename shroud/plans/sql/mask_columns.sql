-- Profiles with names and addresses masked one X per code point; NULL and '' give NULL.
SELECT person_id,
       CASE WHEN full_name IS NULL OR full_name = '' THEN NULL ELSE repeat('X', length(full_name)) END AS full_name,
       email,
       CASE WHEN address IS NULL OR address = '' THEN NULL ELSE repeat('X', length(address)) END AS address,
       ssn, phone, salary, birth_date, country, created_at, updated_at
FROM profiles
