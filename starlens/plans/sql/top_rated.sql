-- The ten best mean ratings among businesses with at least 1000 rows.
SELECT business_id, avg(stars) AS avg_rating, count(*) AS n_reviews
FROM reviews GROUP BY business_id HAVING count(*) >= 1000
ORDER BY avg_rating DESC NULLS LAST, business_id ASC NULLS LAST LIMIT 10
