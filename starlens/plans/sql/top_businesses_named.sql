-- Listing attributes of the ten most-reviewed businesses.
WITH top AS (SELECT business_id, count(*) AS count FROM reviews GROUP BY business_id
             ORDER BY count DESC, business_id ASC NULLS LAST LIMIT 10)
SELECT b.name, b.city, b.stars, top.count
FROM top LEFT JOIN businesses b ON top.business_id = b.business_id
ORDER BY top.count DESC
