-- Profiles plus a pseudonymized email: 8 hex of SHA-256 of the local part, '@', the domain.
SELECT *,
       CASE
         WHEN email IS NULL OR email = '' THEN NULL
         WHEN length(email) - length(replace(email, '@', '')) = 1
           THEN left(sha256(split_part(email, '@', 1)), 8) || '@' || split_part(email, '@', 2)
         ELSE email
       END AS pseudonymized_email
FROM profiles
