WITH current AS (
  SELECT review_id, user_id, business_id, stars, date FROM reviews
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY date DESC, stars DESC NULLS LAST,
    clean_text DESC NULLS LAST, user_id DESC NULLS LAST, business_id DESC NULLS LAST) = 1
), years AS (
  SELECT DISTINCT user_id, year(date) AS year FROM current WHERE user_id IS NOT NULL
), authors AS (
  SELECT user_id, min(year) AS cohort_year FROM years GROUP BY user_id
), cohorts AS (
  SELECT cohort_year, count(*) AS n_authors FROM authors GROUP BY cohort_year
), grid AS (
  SELECT cohort_year, n_authors, s.year FROM cohorts, range(1970, 2200) s(year)
  WHERE s.year >= cohort_year AND s.year <= (SELECT max(year) FROM years)
)
SELECT g.cohort_year::INT AS cohort_year, g.year::INT AS year, g.n_authors, count(y.user_id) AS n_active,
  count(y.user_id) / g.n_authors AS retention
FROM grid g JOIN authors a USING (cohort_year) LEFT JOIN years y ON y.user_id = a.user_id AND y.year = g.year
GROUP BY g.cohort_year, g.year, g.n_authors
