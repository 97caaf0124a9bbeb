-- Business ids listed more than once and how many distinct rows they have.
WITH d AS (SELECT business_id, name, city, state, stars, review_count, is_open, categories, count(*) AS c
           FROM businesses GROUP BY ALL)
SELECT business_id, sum(c) AS count, count(*) AS n_variants FROM d GROUP BY business_id HAVING sum(c) > 1
