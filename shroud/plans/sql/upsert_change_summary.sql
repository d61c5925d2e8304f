-- Per change batch: changes, NULL keys, persons, inserted, updated and superseded changes.
WITH once AS (SELECT DISTINCT ON (change_id) batch_id, change_id, person_id FROM profile_changes),
per_batch AS (
  SELECT batch_id, count(*) AS n_changes, count(*) FILTER (WHERE person_id IS NULL) AS n_null_key,
         count(DISTINCT person_id) AS n_persons
  FROM once GROUP BY batch_id
),
pairs AS (SELECT DISTINCT batch_id, person_id FROM once WHERE person_id IS NOT NULL),
first_seen AS (SELECT person_id, min(batch_id) AS first_batch FROM pairs GROUP BY person_id),
ins AS (
  SELECT p.batch_id, count(*) AS n_inserted
  FROM pairs p JOIN first_seen f USING (person_id)
  WHERE p.batch_id = f.first_batch AND p.person_id NOT IN (SELECT person_id FROM profiles WHERE person_id IS NOT NULL)
  GROUP BY p.batch_id
)
SELECT b.batch_id, n_changes, n_null_key, n_persons,
       coalesce(n_inserted, 0) AS n_inserted,
       n_persons - coalesce(n_inserted, 0) AS n_updated,
       n_changes - n_null_key - n_persons AS n_superseded
FROM per_batch b LEFT JOIN ins USING (batch_id)
