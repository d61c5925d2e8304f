-- Per email domain (trimmed, lower-cased): addresses with one '@' and their distinct pseudonyms.
WITH e AS (
  SELECT email FROM profiles
  WHERE email IS NOT NULL AND email <> '' AND length(email) - length(replace(email, '@', '')) = 1
)
SELECT lower(regexp_replace(split_part(email, '@', 2), '^\s+|\s+$', '', 'g')) AS domain,
       count(*) AS n_profiles,
       count(DISTINCT left(sha256(split_part(email, '@', 1)), 8) || '@' || split_part(email, '@', 2)) AS n_pseudonyms
FROM e GROUP BY 1
