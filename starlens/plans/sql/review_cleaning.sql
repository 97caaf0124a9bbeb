-- Complete current reviews with valid stars, their text reduced to lower-case words.
WITH cur AS (
  SELECT review_id, user_id, business_id, stars, clean_text, date FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY date DESC, stars DESC NULLS LAST,
                                 clean_text DESC NULLS LAST, user_id DESC NULLS LAST, business_id DESC NULLS LAST) AS rn
    FROM reviews) WHERE rn = 1),
words AS (SELECT review_id, user_id, business_id, stars,
            array_to_string(regexp_extract_all(lower(clean_text), '[\p{L}\p{N}][\p{L}\p{N}\p{M}]*'), ' ') AS clean_text, date FROM cur)
SELECT * FROM words
WHERE stars IN (1, 2, 3, 4, 5) AND user_id IS NOT NULL AND business_id IS NOT NULL AND clean_text <> ''
