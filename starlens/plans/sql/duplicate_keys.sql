-- Review ids on two or more rows.
SELECT review_id, count(*) AS count FROM reviews GROUP BY review_id HAVING count(*) > 1
