-- Authors whose reviews meet within 24 hours at two or more businesses.
WITH cur AS (
  SELECT review_id, user_id, business_id, stars, clean_text, date FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY date DESC, stars DESC NULLS LAST,
                                 clean_text DESC NULLS LAST, user_id DESC NULLS LAST, business_id DESC NULLS LAST) AS rn
    FROM reviews) WHERE rn = 1),
met AS (
  SELECT a.business_id, a.user_id AS user_a, b.user_id AS user_b, a.review_id AS review_a, b.review_id AS review_b,
         coalesce(a.stars = b.stars AND a.stars IN (1, 2, 3, 4, 5), false) AS same_stars
  FROM cur a JOIN cur b ON a.business_id = b.business_id AND a.user_id < b.user_id
   AND abs(epoch_us(a.date) - epoch_us(b.date)) <= 86400000000)
SELECT user_a, user_b, count(DISTINCT business_id) AS n_businesses, count(*) AS n_meetings,
       count(*) FILTER (WHERE same_stars) AS n_same_stars
FROM met GROUP BY user_a, user_b HAVING count(DISTINCT business_id) > 1
