-- Reviews with invalid stars or an unknown business, with the reason.
SELECT review_id, date,
       CASE WHEN stars IS NULL OR NOT stars IN (1, 2, 3, 4, 5) THEN 'bad_stars' ELSE 'unknown_business' END AS reason
FROM reviews r
WHERE stars IS NULL OR NOT stars IN (1, 2, 3, 4, 5) OR business_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM businesses b WHERE b.business_id = r.business_id)
