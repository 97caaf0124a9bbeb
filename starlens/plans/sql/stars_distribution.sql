-- Rows per distinct stars value, null and NaN each one group.
SELECT stars, count(*) AS count FROM reviews GROUP BY stars ORDER BY stars NULLS FIRST
