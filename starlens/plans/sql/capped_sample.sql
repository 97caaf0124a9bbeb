-- The first 100000 polar rows per group in MD5 order.
WITH polar AS (
  SELECT review_id, stars, CASE WHEN stars IN (1, 2) THEN 'low' ELSE 'high' END AS rating_group,
         trim(regexp_replace(clean_text, '[ \t\n\x0B\f\r]+', ' ', 'g')) AS clean_text_norm
  FROM reviews WHERE stars IN (1, 2, 4, 5)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY rating_group
                               ORDER BY md5(review_id), review_id, clean_text_norm NULLS FIRST) AS rn
  FROM polar),
sample AS (SELECT review_id, rating_group, clean_text_norm FROM ranked WHERE rn <= 100000)
SELECT review_id, rating_group, clean_text_norm FROM sample
