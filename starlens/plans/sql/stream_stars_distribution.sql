-- Running star distribution once every review has arrived.
SELECT stars, count(*) AS count FROM reviews GROUP BY stars ORDER BY stars NULLS FIRST
