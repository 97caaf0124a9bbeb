-- Per review column: type, rows, nulls and the repeated-id count.
WITH t AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE review_id IS NULL) AS n_review_id,
         count(*) FILTER (WHERE user_id IS NULL) AS n_user_id,
         count(*) FILTER (WHERE business_id IS NULL) AS n_business_id,
         count(*) FILTER (WHERE stars IS NULL) AS n_stars,
         count(*) FILTER (WHERE clean_text IS NULL) AS n_clean_text,
         count(*) FILTER (WHERE date IS NULL) AS n_date
  FROM reviews),
d AS (SELECT count(*) AS dup FROM (SELECT review_id FROM reviews GROUP BY review_id HAVING count(*) > 1))
SELECT 'review_id' AS column_name, 'string' AS data_type, n AS n_rows, n_review_id AS n_nulls, dup AS n_duplicate_keys FROM t, d
UNION ALL SELECT 'user_id', 'string', n, n_user_id, dup FROM t, d
UNION ALL SELECT 'business_id', 'string', n, n_business_id, dup FROM t, d
UNION ALL SELECT 'stars', 'double', n, n_stars, dup FROM t, d
UNION ALL SELECT 'clean_text', 'string', n, n_clean_text, dup FROM t, d
UNION ALL SELECT 'date', 'timestamp', n, n_date, dup FROM t, d
