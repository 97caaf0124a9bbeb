-- Review count per star label in star order.
WITH d AS (SELECT stars, count(*) AS c FROM reviews GROUP BY stars)
SELECT CAST(row_number() OVER (ORDER BY stars NULLS FIRST) AS INTEGER) AS position,
       CASE WHEN stars IS NULL THEN NULL WHEN isnan(stars) THEN 'NaN' ELSE CAST(stars AS VARCHAR) END AS label,
       'reviews' AS series, CAST(c AS DOUBLE) AS value
FROM d
