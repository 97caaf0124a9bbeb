-- The 30 most frequent content words per group over all polar rows.
WITH polar AS (
  SELECT review_id, stars, CASE WHEN stars IN (1, 2) THEN 'low' ELSE 'high' END AS rating_group,
         trim(regexp_replace(clean_text, '[ \t\n\x0B\f\r]+', ' ', 'g')) AS clean_text_norm
  FROM reviews WHERE stars IN (1, 2, 4, 5)),
toks AS (SELECT review_id, rating_group, unnest(string_split(clean_text_norm, ' ')) AS token FROM polar),
content AS (
  SELECT review_id, rating_group, token FROM toks
  WHERE length(token) >= 3 AND NOT regexp_full_match(token, '[0-9]+')
    AND token NOT IN (SELECT word FROM lexicons WHERE lexicon = 'stop')),
f AS (SELECT rating_group, token, count(*) AS count FROM content GROUP BY rating_group, token),
r AS (SELECT *, row_number() OVER (PARTITION BY rating_group ORDER BY count DESC, token) AS rank FROM f)
SELECT rating_group, CAST(rank AS INTEGER) AS rank, token, count FROM r WHERE rank <= 30
