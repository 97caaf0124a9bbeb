-- Review business ids that are null or unlisted, with row and id counts.
SELECT business_id, count(*) AS n_reviews, count(DISTINCT review_id) AS n_review_ids
FROM reviews r
WHERE business_id IS NULL OR NOT EXISTS (SELECT 1 FROM businesses b WHERE b.business_id = r.business_id)
GROUP BY business_id
