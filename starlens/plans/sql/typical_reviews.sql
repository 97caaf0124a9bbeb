-- The low- and the high-rated review of each business closest to the sum of their word vectors.
WITH cur AS (
  SELECT review_id, user_id, business_id, stars, clean_text, date FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY date DESC, stars DESC NULLS LAST,
                                 clean_text DESC NULLS LAST, user_id DESC NULLS LAST, business_id DESC NULLS LAST) AS rn
    FROM reviews) WHERE rn = 1),
tokens AS (
  SELECT business_id, CASE WHEN stars <= 2 THEN 'low' ELSE 'high' END AS rating_group, review_id,
         unnest(string_split(trim(regexp_replace(clean_text, '[ \t\n\x0B\f\r]+', ' ', 'g')), ' ')) AS token
  FROM cur WHERE business_id IS NOT NULL AND stars IN (1, 2, 4, 5)),
counts AS (
  SELECT *, count(*) AS n FROM tokens
  WHERE length(token) >= 3 AND NOT regexp_full_match(token, '[0-9]+')
    AND token NOT IN (SELECT word FROM lexicons WHERE lexicon = 'stop' AND word IS NOT NULL)
  GROUP BY ALL),
weighted AS (
  SELECT *, n * ln((SELECT count(DISTINCT review_id) FROM counts)::DOUBLE / count(*) OVER (PARTITION BY token)) AS w FROM counts),
vectors AS (SELECT *, w / sqrt(sum(w * w) OVER (PARTITION BY review_id)) AS u FROM weighted WHERE w > 0),
profiles AS (SELECT business_id, rating_group, token, sum(u) AS p FROM vectors GROUP BY ALL),
lengths AS (SELECT business_id, rating_group, sqrt(sum(p * p)) AS len FROM profiles GROUP BY ALL),
cosines AS (
  SELECT business_id, rating_group, review_id, sum(u * p) / any_value(len) AS c
  FROM vectors JOIN profiles USING (business_id, rating_group, token) JOIN lengths USING (business_id, rating_group) GROUP BY ALL),
best AS (SELECT *, max(c) OVER g AS top, count(*) OVER g AS n_reviews FROM cosines WINDOW g AS (PARTITION BY business_id, rating_group))
SELECT business_id, rating_group, any_value(n_reviews) AS n_reviews, any_value(top) AS similarity, min(review_id) AS review_id
FROM best WHERE c >= top * (1 - 1e-9) GROUP BY business_id, rating_group
