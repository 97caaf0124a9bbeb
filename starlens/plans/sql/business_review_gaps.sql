-- Times between consecutive current reviews of each business, and since its last one.
WITH cur AS (
  SELECT review_id, user_id, business_id, stars, clean_text, date FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY date DESC, stars DESC NULLS LAST,
                                 clean_text DESC NULLS LAST, user_id DESC NULLS LAST, business_id DESC NULLS LAST) AS rn
    FROM reviews) WHERE rn = 1),
steps AS (SELECT business_id, date, epoch_us(date) - epoch_us(lag(date) OVER (PARTITION BY business_id ORDER BY date)) AS gap
          FROM cur WHERE business_id IS NOT NULL)
SELECT business_id, count(*) AS n_reviews,
  list_sort(list(gap) FILTER (WHERE gap IS NOT NULL))[count(*) // 2] / 86400e6 AS median_gap_days,
  max(gap) / 86400e6 AS longest_gap_days,
  max(date) AS last_date,
  ((SELECT max(epoch_us(date)) FROM cur) - epoch_us(max(date))) / 86400e6 AS quiet_days
FROM steps GROUP BY business_id
