-- The ten most frequent content words of low and of high reviews in the capped sample.
WITH polar AS (
  SELECT review_id, stars, CASE WHEN stars IN (1, 2) THEN 'low' ELSE 'high' END AS rating_group,
         trim(regexp_replace(clean_text, '[ \t\n\x0B\f\r]+', ' ', 'g')) AS clean_text_norm
  FROM reviews WHERE stars IN (1, 2, 4, 5)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY rating_group
                               ORDER BY md5(review_id), review_id, clean_text_norm NULLS FIRST) AS rn
  FROM polar),
sample AS (SELECT review_id, rating_group, clean_text_norm FROM ranked WHERE rn <= 100000),
toks AS (SELECT review_id, rating_group, unnest(string_split(clean_text_norm, ' ')) AS token FROM sample),
content AS (
  SELECT review_id, rating_group, token FROM toks
  WHERE length(token) >= 3 AND NOT regexp_full_match(token, '[0-9]+')
    AND token NOT IN (SELECT word FROM lexicons WHERE lexicon = 'stop')),
f AS (SELECT rating_group, token, count(*) AS c FROM content GROUP BY rating_group, token),
r AS (SELECT *, row_number() OVER (PARTITION BY rating_group ORDER BY c DESC, token) AS rn FROM f)
SELECT CAST(rn AS INTEGER) AS position, token AS label, rating_group AS series, CAST(c AS DOUBLE) AS value FROM r WHERE rn <= 10
