-- Rows whose review id hash falls in the first one percent of the hash space.
SELECT * FROM reviews WHERE substr(md5(review_id), 1, 8) < '028f5c29'
