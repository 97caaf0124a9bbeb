-- Per business category: businesses, current reviews and valid-rating mean.
WITH cur AS (
  SELECT review_id, user_id, business_id, stars, clean_text, date FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY date DESC, stars DESC NULLS LAST,
                                 clean_text DESC NULLS LAST, user_id DESC NULLS LAST, business_id DESC NULLS LAST) AS rn
    FROM reviews) WHERE rn = 1),
cats AS (SELECT DISTINCT business_id, unnest(categories) AS category FROM businesses),
b AS (SELECT business_id, count(*) AS n, count(*) FILTER (WHERE stars IN (1, 2, 3, 4, 5)) AS nv, sum(stars) FILTER (WHERE stars IN (1, 2, 3, 4, 5)) AS sv
      FROM cur WHERE business_id IS NOT NULL GROUP BY business_id),
cc AS (SELECT DISTINCT business_id, category FROM cats WHERE category IS NOT NULL)
SELECT category, count(*) AS n_businesses, CAST(coalesce(sum(b.n), 0) AS BIGINT) AS n_reviews, sum(b.sv) / nullif(sum(b.nv), 0) AS avg_stars
FROM cc LEFT JOIN b USING (business_id) GROUP BY category
