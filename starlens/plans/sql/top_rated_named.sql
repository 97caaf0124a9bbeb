-- Name and city of the best-rated businesses with at least 1000 rows.
WITH top AS (SELECT business_id, avg(stars) AS avg_rating, count(*) AS n_reviews
             FROM reviews GROUP BY business_id HAVING count(*) >= 1000
             ORDER BY avg_rating DESC NULLS LAST, business_id ASC NULLS LAST LIMIT 10)
SELECT b.name, b.city, round(top.avg_rating, 3) AS avg_rating, top.n_reviews
FROM top LEFT JOIN businesses b ON top.business_id = b.business_id
ORDER BY avg_rating DESC
