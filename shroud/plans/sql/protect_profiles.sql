-- The whole profile policy: token, masks, strict email pseudonym, salted SSN digest.
SELECT left(sha256(CAST(person_id AS VARCHAR)), 16) AS person_token,
       CASE WHEN full_name IS NULL OR full_name = '' THEN NULL ELSE repeat('X', length(full_name)) END AS full_name,
       CASE
         WHEN email IS NULL OR email = '' THEN NULL
         WHEN length(email) - length(replace(email, '@', '')) = 1
           THEN left(sha256(split_part(email, '@', 1)), 8) || '@' || split_part(email, '@', 2)
       END AS email,
       CASE WHEN address IS NULL OR address = '' THEN NULL ELSE repeat('X', length(address)) END AS address,
       sha256('default-salt-value' || ssn) AS ssn,
       CASE WHEN phone IS NULL OR phone = '' THEN NULL ELSE repeat('X', length(phone)) END AS phone,
       salary, birth_date, country, created_at, updated_at
FROM profiles
