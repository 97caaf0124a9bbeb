-- The date that best splits the valid ratings of each business into two levels.
WITH cur AS (
  SELECT review_id, user_id, business_id, stars, clean_text, date FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY date DESC, stars DESC NULLS LAST,
                                 clean_text DESC NULLS LAST, user_id DESC NULLS LAST, business_id DESC NULLS LAST) AS rn
    FROM reviews) WHERE rn = 1),
used AS (SELECT business_id, date, stars FROM cur WHERE business_id IS NOT NULL AND stars IN (1, 2, 3, 4, 5)),
sides AS (
  SELECT d.business_id, d.date AS shift_date,
    count(*) FILTER (WHERE u.date < d.date) AS n_before, count(*) FILTER (WHERE u.date >= d.date) AS n_after,
    avg(u.stars) FILTER (WHERE u.date < d.date) AS avg_before, avg(u.stars) FILTER (WHERE u.date >= d.date) AS avg_after
  FROM (SELECT DISTINCT business_id, date FROM used) d JOIN used u USING (business_id) GROUP BY ALL),
scored AS (SELECT *, n_before * n_after / (n_before + n_after) * (avg_after - avg_before) ** 2 AS score
           FROM sides WHERE n_before > 0),
best AS (SELECT *, max(score) OVER (PARTITION BY business_id) AS top FROM scored)
SELECT * EXCLUDE (top) FROM best WHERE score >= top * (1 - 1e-9)
QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY shift_date) = 1
