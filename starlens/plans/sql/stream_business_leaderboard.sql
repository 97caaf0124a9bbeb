-- Running leaderboard once every review has arrived.
SELECT business_id, count(*) AS count FROM reviews GROUP BY business_id
ORDER BY count DESC, business_id ASC NULLS LAST LIMIT 10
