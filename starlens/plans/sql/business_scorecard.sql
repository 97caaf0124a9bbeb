-- Per business over current reviews: volume, authors, valid-rating mean and mix, span.
WITH cur AS (
  SELECT review_id, user_id, business_id, stars, clean_text, date FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY date DESC, stars DESC NULLS LAST,
                                 clean_text DESC NULLS LAST, user_id DESC NULLS LAST, business_id DESC NULLS LAST) AS rn
    FROM reviews) WHERE rn = 1)
SELECT business_id, count(*) AS n_reviews, count(DISTINCT user_id) AS n_users,
  count(*) FILTER (WHERE stars IN (1, 2, 3, 4, 5)) AS n_valid, avg(stars) FILTER (WHERE stars IN (1, 2, 3, 4, 5)) AS avg_stars,
  (count(*) FILTER (WHERE stars IN (1, 2)))::DOUBLE / nullif(count(*) FILTER (WHERE stars IN (1, 2, 3, 4, 5)), 0) AS share_low,
  (count(*) FILTER (WHERE stars IN (4, 5)))::DOUBLE / nullif(count(*) FILTER (WHERE stars IN (1, 2, 3, 4, 5)), 0) AS share_high,
  min(date) AS first_date, max(date) AS last_date
FROM cur WHERE business_id IS NOT NULL GROUP BY business_id
