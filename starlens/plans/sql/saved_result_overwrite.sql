-- The star distribution as saved and read back.
SELECT stars, count(*) AS count FROM reviews GROUP BY stars ORDER BY stars NULLS FIRST
