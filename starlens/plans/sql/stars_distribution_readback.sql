-- The star distribution by count descending, at most 50 rows.
SELECT stars, count(*) AS count FROM reviews GROUP BY stars ORDER BY count DESC, stars ASC NULLS LAST LIMIT 50
