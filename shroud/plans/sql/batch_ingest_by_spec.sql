-- The landed records exactly as stored.
SELECT * FROM landing_records
