-- Landed records with the id replaced by its salted SHA-256 and the category masked.
SELECT sha256('default-salt-value' || id) AS id, "timestamp", value,
       CASE WHEN category IS NULL OR category = '' THEN NULL ELSE repeat('X', length(category)) END AS category,
       is_active, source_file, line_number
FROM landing_records
