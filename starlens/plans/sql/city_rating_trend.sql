-- Per listing city (trimmed, lower-cased) and UTC year over current reviews of listed businesses.
WITH cur AS (
  SELECT review_id, user_id, business_id, stars, clean_text, date FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY date DESC, stars DESC NULLS LAST,
                                 clean_text DESC NULLS LAST, user_id DESC NULLS LAST, business_id DESC NULLS LAST) AS rn
    FROM reviews) WHERE rn = 1),
c AS (SELECT DISTINCT business_id, lower(regexp_replace(city, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')) AS city
      FROM businesses),
cc AS (SELECT * FROM c WHERE city IS NOT NULL AND city <> '' AND business_id IS NOT NULL),
py AS (SELECT business_id, CAST(year(timezone('UTC', date)) AS INTEGER) AS year, count(*) AS n,
              count(*) FILTER (WHERE stars IN (1, 2, 3, 4, 5)) AS nv, sum(stars) FILTER (WHERE stars IN (1, 2, 3, 4, 5)) AS sv
       FROM cur WHERE business_id IS NOT NULL GROUP BY 1, 2)
SELECT cc.city, py.year, count(*) AS n_businesses, CAST(sum(py.n) AS BIGINT) AS n_reviews, CAST(sum(py.nv) AS BIGINT) AS n_valid,
       sum(py.sv) / nullif(sum(py.nv), 0) AS avg_stars
FROM cc JOIN py USING (business_id) GROUP BY 1, 2 ORDER BY 1, 2 NULLS LAST
