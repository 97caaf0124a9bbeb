-- Number of review ids on two or more rows.
SELECT count(*) AS n_duplicate_keys
FROM (SELECT review_id FROM reviews GROUP BY review_id HAVING count(*) > 1)
