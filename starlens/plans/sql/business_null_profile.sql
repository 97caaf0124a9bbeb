-- SQL nulls per business listing column.
SELECT count(*) FILTER (WHERE business_id IS NULL) AS business_id,
       count(*) FILTER (WHERE name IS NULL) AS name,
       count(*) FILTER (WHERE city IS NULL) AS city,
       count(*) FILTER (WHERE state IS NULL) AS state,
       count(*) FILTER (WHERE stars IS NULL) AS stars,
       count(*) FILTER (WHERE review_count IS NULL) AS review_count,
       count(*) FILTER (WHERE is_open IS NULL) AS is_open,
       count(*) FILTER (WHERE categories IS NULL) AS categories
FROM businesses
