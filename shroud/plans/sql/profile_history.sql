-- Each person's versions in time: the profile first, then one change per moment, however late it arrived.
WITH kept AS (
  SELECT DISTINCT ON (person_id, changed_at) * FROM profile_changes WHERE person_id IS NOT NULL
  ORDER BY person_id, changed_at, change_id DESC
), versions AS (
  SELECT CAST(NULL AS TIMESTAMPTZ) AS valid_from, person_id, full_name, email, address, ssn, phone, salary,
         birth_date, country, created_at, updated_at FROM profiles
  UNION ALL
  SELECT changed_at, person_id, full_name, email, address, ssn, phone, salary,
         birth_date, country, created_at, updated_at FROM kept
)
SELECT person_id, CAST(row_number() OVER w AS INTEGER) AS version, valid_from, lead(valid_from) OVER w AS valid_to,
       full_name, email, address, ssn, phone, salary, birth_date, country, created_at, updated_at
FROM versions WINDOW w AS (PARTITION BY person_id ORDER BY valid_from NULLS FIRST)
