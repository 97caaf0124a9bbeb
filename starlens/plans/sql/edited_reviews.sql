-- Review ids with two or more distinct versions, first and last rating.
WITH v AS (SELECT DISTINCT * FROM reviews),
r AS (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY date ASC, stars DESC NULLS LAST, clean_text DESC NULLS LAST) AS rf,
                row_number() OVER (PARTITION BY review_id ORDER BY date DESC, stars DESC NULLS LAST, clean_text DESC NULLS LAST) AS rl,
                count(*) OVER (PARTITION BY review_id) AS n_versions
      FROM v)
SELECT f.review_id, f.n_versions, f.date AS first_date, l.date AS last_date, f.stars AS first_stars, l.stars AS last_stars
FROM r f JOIN r l ON f.review_id = l.review_id AND f.rf = 1 AND l.rl = 1
WHERE f.n_versions > 1
