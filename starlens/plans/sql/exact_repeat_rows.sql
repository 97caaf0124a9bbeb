-- Rows delivered more than once, identical in every column.
SELECT review_id, date, stars, count(*) AS n_copies
FROM reviews GROUP BY review_id, user_id, business_id, stars, clean_text, date HAVING count(*) > 1
