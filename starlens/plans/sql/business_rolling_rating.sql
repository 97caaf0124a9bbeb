-- Per business and month: that month's reviews and the trailing 12-month valid mean.
WITH cur AS (
  SELECT review_id, user_id, business_id, stars, clean_text, date FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY date DESC, stars DESC NULLS LAST,
                                 clean_text DESC NULLS LAST, user_id DESC NULLS LAST, business_id DESC NULLS LAST) AS rn
    FROM reviews) WHERE rn = 1),
m AS (SELECT business_id, year(timezone('UTC', date)) * 12 + month(timezone('UTC', date)) - 1 AS mi,
             count(*) AS n_month, count(*) FILTER (WHERE stars IN (1, 2, 3, 4, 5)) AS nv, sum(stars) FILTER (WHERE stars IN (1, 2, 3, 4, 5)) AS sv
      FROM cur WHERE business_id IS NOT NULL GROUP BY 1, 2),
w AS (SELECT *, sum(nv) OVER (PARTITION BY business_id ORDER BY mi RANGE BETWEEN 11 PRECEDING AND CURRENT ROW) AS n12,
             sum(sv) OVER (PARTITION BY business_id ORDER BY mi RANGE BETWEEN 11 PRECEDING AND CURRENT ROW) AS s12 FROM m)
SELECT business_id, printf('%04d-%02d', mi // 12, mi % 12 + 1) AS month, n_month, CAST(n12 AS BIGINT) AS n_12m,
       CASE WHEN n12 > 0 THEN s12 / n12 END AS avg_12m
FROM w
