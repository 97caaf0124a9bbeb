-- Per author: mean valid rating in their first and in their latest UTC year of reviews.
WITH cur AS (
  SELECT review_id, user_id, business_id, stars, clean_text, date FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY date DESC, stars DESC NULLS LAST,
                                 clean_text DESC NULLS LAST, user_id DESC NULLS LAST, business_id DESC NULLS LAST) AS rn
    FROM reviews) WHERE rn = 1),
y AS (SELECT user_id, CAST(year(timezone('UTC', date)) AS INTEGER) AS year, count(*) AS n, sum(stars) AS s
      FROM cur WHERE user_id IS NOT NULL AND date IS NOT NULL AND stars IN (1, 2, 3, 4, 5) GROUP BY 1, 2),
b AS (SELECT user_id, min(year) AS first_year, max(year) AS last_year, count(*) AS n_years FROM y GROUP BY user_id)
SELECT b.user_id, b.first_year, b.last_year, b.n_years, f.n AS n_first, f.s / f.n AS avg_first,
       l.n AS n_last, l.s / l.n AS avg_last, l.s / l.n - f.s / f.n AS drift
FROM b JOIN y f ON f.user_id = b.user_id AND f.year = b.first_year
       JOIN y l ON l.user_id = b.user_id AND l.year = b.last_year
