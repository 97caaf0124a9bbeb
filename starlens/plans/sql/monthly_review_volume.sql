-- Rows per UTC month of writing and rating group.
SELECT strftime(timezone('UTC', date), '%Y-%m') AS month,
       CASE WHEN stars IN (1, 2) THEN 'low' WHEN stars IN (4, 5) THEN 'high' ELSE 'mid' END AS rating_group,
       count(*) AS n_reviews
FROM reviews GROUP BY 1, 2 ORDER BY 1, 2
