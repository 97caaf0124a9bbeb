-- Normalised texts shared by two or more current reviews.
WITH cur AS (
  SELECT review_id, user_id, business_id, stars, clean_text, date FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY date DESC, stars DESC NULLS LAST,
                                 clean_text DESC NULLS LAST, user_id DESC NULLS LAST, business_id DESC NULLS LAST) AS rn
    FROM reviews) WHERE rn = 1),
t AS (SELECT review_id, user_id, trim(regexp_replace(clean_text, '[ \t\n\x0B\f\r]+', ' ', 'g')) AS txt FROM cur)
SELECT md5(txt) AS text_hash, count(*) AS n_reviews, count(DISTINCT user_id) AS n_users, list_sort(list(review_id)) AS review_ids
FROM t WHERE txt IS NOT NULL AND txt <> '' GROUP BY txt HAVING count(*) >= 2
