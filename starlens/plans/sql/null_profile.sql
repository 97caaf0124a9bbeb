-- SQL nulls per review column.
SELECT count(*) FILTER (WHERE review_id IS NULL) AS review_id,
       count(*) FILTER (WHERE user_id IS NULL) AS user_id,
       count(*) FILTER (WHERE business_id IS NULL) AS business_id,
       count(*) FILTER (WHERE stars IS NULL) AS stars,
       count(*) FILTER (WHERE clean_text IS NULL) AS clean_text,
       count(*) FILTER (WHERE date IS NULL) AS date
FROM reviews
