-- Per author over current reviews.
WITH cur AS (
  SELECT review_id, user_id, business_id, stars, clean_text, date FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY date DESC, stars DESC NULLS LAST,
                                 clean_text DESC NULLS LAST, user_id DESC NULLS LAST, business_id DESC NULLS LAST) AS rn
    FROM reviews) WHERE rn = 1)
SELECT user_id, count(*) AS n_reviews, count(DISTINCT business_id) AS n_businesses,
  avg(stars) FILTER (WHERE stars IN (1, 2, 3, 4, 5)) AS avg_stars, min(date) AS first_date, max(date) AS last_date,
  count(DISTINCT CAST(timezone('UTC', date) AS DATE)) AS active_days
FROM cur WHERE user_id IS NOT NULL GROUP BY user_id
