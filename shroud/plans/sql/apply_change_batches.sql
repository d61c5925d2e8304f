-- Profiles after every change batch in order: per person the change of the latest batch wins.
WITH once AS (SELECT DISTINCT ON (change_id) * FROM profile_changes),
newest AS (
  SELECT * FROM once WHERE person_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY batch_id DESC, changed_at DESC, change_id DESC) = 1
),
src AS (SELECT * FROM newest UNION ALL SELECT * FROM once WHERE person_id IS NULL)
SELECT
  CASE WHEN s.change_id IS NOT NULL THEN s.person_id ELSE t.person_id END AS person_id,
  CASE WHEN s.change_id IS NOT NULL THEN s.full_name ELSE t.full_name END AS full_name,
  CASE WHEN s.change_id IS NOT NULL THEN s.email ELSE t.email END AS email,
  CASE WHEN s.change_id IS NOT NULL THEN s.address ELSE t.address END AS address,
  CASE WHEN s.change_id IS NOT NULL THEN s.ssn ELSE t.ssn END AS ssn,
  CASE WHEN s.change_id IS NOT NULL THEN s.phone ELSE t.phone END AS phone,
  CASE WHEN s.change_id IS NOT NULL THEN s.salary ELSE t.salary END AS salary,
  CASE WHEN s.change_id IS NOT NULL THEN s.birth_date ELSE t.birth_date END AS birth_date,
  CASE WHEN s.change_id IS NOT NULL THEN s.country ELSE t.country END AS country,
  CASE WHEN s.change_id IS NOT NULL THEN s.created_at ELSE t.created_at END AS created_at,
  CASE WHEN s.change_id IS NOT NULL THEN s.updated_at ELSE t.updated_at END AS updated_at
FROM profiles t FULL OUTER JOIN src s ON t.person_id = s.person_id
