-- Email pseudonyms produced by two or more distinct local parts.
WITH e AS (SELECT email FROM profiles UNION ALL SELECT email FROM profile_changes),
v AS (
  SELECT email FROM e
  WHERE email IS NOT NULL AND email <> '' AND length(email) - length(replace(email, '@', '')) = 1
)
SELECT left(sha256(split_part(email, '@', 1)), 8) || '@' || split_part(email, '@', 2) AS pseudonym,
       count(DISTINCT split_part(email, '@', 1)) AS n_local_parts,
       count(*) AS n_rows
FROM v GROUP BY 1
HAVING count(DISTINCT split_part(email, '@', 1)) >= 2
