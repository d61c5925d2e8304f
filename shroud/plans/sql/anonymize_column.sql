-- Profiles with the SSN replaced by the first 16 hex characters of its unsalted SHA-256.
SELECT person_id, full_name, email, address,
       left(sha256(ssn), 16) AS ssn,
       phone, salary, birth_date, country, created_at, updated_at
FROM profiles
