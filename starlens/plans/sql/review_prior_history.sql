-- Valid ratings that the business and the author of each current review had before its date.
WITH cur AS (
  SELECT review_id, user_id, business_id, stars, clean_text, date FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY date DESC, stars DESC NULLS LAST,
                                 clean_text DESC NULLS LAST, user_id DESC NULLS LAST, business_id DESC NULLS LAST) AS rn
    FROM reviews) WHERE rn = 1),
ok AS (SELECT *, CASE WHEN stars IN (1, 2, 3, 4, 5) THEN stars END AS valid FROM cur)
SELECT review_id,
  CASE WHEN business_id IS NULL THEN 0 ELSE count(valid) OVER b END AS business_n,
  CASE WHEN business_id IS NOT NULL THEN avg(valid) OVER b END AS business_mean,
  CASE WHEN user_id IS NULL THEN 0 ELSE count(valid) OVER u END AS user_n,
  CASE WHEN user_id IS NOT NULL THEN avg(valid) OVER u END AS user_mean
FROM ok
WINDOW b AS (PARTITION BY business_id ORDER BY date RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP),
       u AS (PARTITION BY user_id ORDER BY date RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP)
