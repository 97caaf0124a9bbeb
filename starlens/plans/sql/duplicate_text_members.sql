-- Every current review whose normalised text is shared by another current review, one row each.
WITH cur AS (
  SELECT review_id, user_id, business_id, stars, clean_text, date FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY date DESC, stars DESC NULLS LAST,
                                 clean_text DESC NULLS LAST, user_id DESC NULLS LAST, business_id DESC NULLS LAST) AS rn
    FROM reviews) WHERE rn = 1),
t AS (SELECT review_id, user_id, trim(regexp_replace(clean_text, '[ \t\n\x0B\f\r]+', ' ', 'g')) AS txt FROM cur),
k AS (SELECT review_id, user_id, txt FROM t WHERE txt IS NOT NULL AND txt <> '')
SELECT md5(txt) AS text_hash, count(*) OVER (PARTITION BY txt) AS n_reviews, review_id, user_id
FROM k QUALIFY count(*) OVER (PARTITION BY txt) >= 2
