-- Current reviews once every review has arrived.
WITH cur AS (
  SELECT review_id, user_id, business_id, stars, clean_text, date FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY date DESC, stars DESC NULLS LAST,
                                 clean_text DESC NULLS LAST, user_id DESC NULLS LAST, business_id DESC NULLS LAST) AS rn
    FROM reviews) WHERE rn = 1),
v AS (SELECT review_id, count(*) AS n_versions FROM (SELECT DISTINCT * FROM reviews) GROUP BY review_id)
SELECT cur.*, v.n_versions FROM cur JOIN v USING (review_id)
