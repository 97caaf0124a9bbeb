-- The ten authors with most review rows, ties by id, null last.
SELECT user_id, count(*) AS count FROM reviews GROUP BY user_id
ORDER BY count DESC, user_id ASC NULLS LAST LIMIT 10
