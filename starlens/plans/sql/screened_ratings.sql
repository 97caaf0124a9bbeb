-- Mean ratings with and without copied and coordinated reviews.
WITH cur AS (
  SELECT review_id, user_id, business_id, stars, clean_text, date FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY date DESC, stars DESC NULLS LAST,
                                 clean_text DESC NULLS LAST, user_id DESC NULLS LAST, business_id DESC NULLS LAST) AS rn
    FROM reviews) WHERE rn = 1),
met AS (
  SELECT a.business_id, a.user_id AS user_a, b.user_id AS user_b, a.review_id AS review_a, b.review_id AS review_b,
         coalesce(a.stars = b.stars AND a.stars IN (1, 2, 3, 4, 5), false) AS same_stars
  FROM cur a JOIN cur b ON a.business_id = b.business_id AND a.user_id < b.user_id
   AND abs(epoch_us(a.date) - epoch_us(b.date)) <= 86400000000),
pairs AS (SELECT user_a, user_b FROM met GROUP BY ALL HAVING count(DISTINCT business_id) > 1),
coordinated AS (SELECT DISTINCT unnest([review_a, review_b]) AS review_id FROM met SEMI JOIN pairs USING (user_a, user_b)),
texts AS (SELECT review_id, trim(regexp_replace(clean_text, '[ \t\n\x0B\f\r]+', ' ', 'g')) AS txt FROM cur),
copied AS (SELECT review_id FROM texts WHERE txt <> '' QUALIFY count(*) OVER (PARTITION BY txt) > 1),
marked AS (
  SELECT business_id, CASE WHEN stars IN (1, 2, 3, 4, 5) THEN stars END AS stars,
         review_id IN (SELECT review_id FROM copied) AS cp, review_id IN (SELECT review_id FROM coordinated) AS co
  FROM cur WHERE business_id IS NOT NULL)
SELECT business_id, count(*) AS n_reviews, count(*) FILTER (WHERE cp) AS n_copied, count(*) FILTER (WHERE co) AS n_coordinated,
       count(*) FILTER (WHERE cp OR co) AS n_suspect, avg(stars) AS avg_all, avg(stars) FILTER (WHERE NOT (cp OR co)) AS avg_screened
FROM marked GROUP BY business_id
