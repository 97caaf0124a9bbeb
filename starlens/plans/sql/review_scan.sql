-- The review table, whole.
SELECT review_id, user_id, business_id, stars, clean_text, date FROM reviews
