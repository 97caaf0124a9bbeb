-- Lexicon hits per review over all polar rows.
WITH polar AS (
  SELECT review_id, stars, CASE WHEN stars IN (1, 2) THEN 'low' ELSE 'high' END AS rating_group,
         trim(regexp_replace(clean_text, '[ \t\n\x0B\f\r]+', ' ', 'g')) AS clean_text_norm
  FROM reviews WHERE stars IN (1, 2, 4, 5)),
base AS (SELECT * FROM polar),
toks AS (SELECT review_id, rating_group, unnest(string_split(clean_text_norm, ' ')) AS token FROM base),
content AS (
  SELECT review_id, rating_group, token FROM toks
  WHERE length(token) >= 3 AND NOT regexp_full_match(token, '[0-9]+')
    AND token NOT IN (SELECT word FROM lexicons WHERE lexicon = 'stop')),
n AS (SELECT rating_group, count(*) AS n_reviews FROM base GROUP BY rating_group),
c AS (SELECT rating_group, count(*) AS h FROM content WHERE token IN (SELECT word FROM lexicons WHERE lexicon = 'complaint') GROUP BY rating_group),
p AS (SELECT rating_group, count(*) AS h FROM content WHERE token IN (SELECT word FROM lexicons WHERE lexicon = 'positive') GROUP BY rating_group)
SELECT n.rating_group, n.n_reviews, coalesce(c.h, 0) AS complaint_word_hits, coalesce(p.h, 0) AS positive_word_hits,
       coalesce(c.h, 0) / n.n_reviews AS complaint_hits_per_review, coalesce(p.h, 0) / n.n_reviews AS positive_hits_per_review
FROM n LEFT JOIN c USING (rating_group) LEFT JOIN p USING (rating_group) ORDER BY n.rating_group
