WITH current AS (
  SELECT review_id, user_id, business_id, stars, date FROM reviews
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY date DESC, stars DESC NULLS LAST,
    clean_text DESC NULLS LAST, user_id DESC NULLS LAST, business_id DESC NULLS LAST) = 1
)
SELECT user_id, business_id, count(*) AS n_reviews, count(DISTINCT year(date)) AS n_years,
  min(date) AS first_date, max(date) AS last_date,
  first(stars ORDER BY date, review_id) AS first_stars, last(stars ORDER BY date, review_id) AS last_stars,
  CASE WHEN first(stars ORDER BY date, review_id) IN (1, 2, 3, 4, 5) AND last(stars ORDER BY date, review_id) IN (1, 2, 3, 4, 5)
    THEN last(stars ORDER BY date, review_id) - first(stars ORDER BY date, review_id) END AS stars_change
FROM current WHERE user_id IS NOT NULL AND business_id IS NOT NULL
GROUP BY user_id, business_id HAVING count(DISTINCT year(date)) > 1
