-- Each business's fullest window of seven days that starts with a review, against its other reviews.
WITH cur AS (
  SELECT review_id, user_id, business_id, stars, clean_text, date FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY date DESC, stars DESC NULLS LAST,
                                 clean_text DESC NULLS LAST, user_id DESC NULLS LAST, business_id DESC NULLS LAST) AS rn
    FROM reviews) WHERE rn = 1),
ok AS (SELECT business_id, date, CASE WHEN stars IN (1, 2, 3, 4, 5) THEN stars END AS valid
       FROM cur WHERE business_id IS NOT NULL),
w AS (SELECT business_id, date, count(*) OVER s AS n, count(valid) OVER s AS n_valid, sum(valid) OVER s AS total
      FROM ok WINDOW s AS (PARTITION BY business_id ORDER BY date
                           RANGE BETWEEN CURRENT ROW AND INTERVAL '604799.999999 seconds' FOLLOWING)),
top AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY n DESC, date) AS rn FROM w) WHERE rn = 1),
whole AS (SELECT business_id, count(*) AS n_reviews, count(valid) AS n_valid, coalesce(sum(valid), 0) AS total FROM ok GROUP BY business_id)
SELECT business_id, whole.n_reviews, top.date AS window_start, top.n AS n_window,
  top.total / nullif(top.n_valid, 0) AS avg_window,
  (whole.total - coalesce(top.total, 0)) / nullif(whole.n_valid - top.n_valid, 0) AS avg_other
FROM top JOIN whole USING (business_id)
