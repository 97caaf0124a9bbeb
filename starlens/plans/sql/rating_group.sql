-- low for 1 or 2 stars, high for 4 or 5, mid otherwise.
SELECT review_id, stars,
       CASE WHEN stars IN (1, 2) THEN 'low' WHEN stars IN (4, 5) THEN 'high' ELSE 'mid' END AS rating_group
FROM reviews
