-- The ten businesses with most review rows, ties by id, null last.
SELECT business_id, count(*) AS count FROM reviews GROUP BY business_id
ORDER BY count DESC, business_id ASC NULLS LAST LIMIT 10
