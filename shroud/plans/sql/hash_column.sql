-- Profiles with person_id replaced by the SHA-256 of the salt followed by its decimal text.
SELECT sha256('default-salt-value' || CAST(person_id AS VARCHAR)) AS person_id,
       full_name, email, address, ssn, phone, salary, birth_date, country, created_at, updated_at
FROM profiles
