-- Complaint and positive hits per review per rating group, as two series.
WITH polar AS (
  SELECT review_id, stars, CASE WHEN stars IN (1, 2) THEN 'low' ELSE 'high' END AS rating_group,
         trim(regexp_replace(clean_text, '[ \t\n\x0B\f\r]+', ' ', 'g')) AS clean_text_norm
  FROM reviews WHERE stars IN (1, 2, 4, 5)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY rating_group
                               ORDER BY md5(review_id), review_id, clean_text_norm NULLS FIRST) AS rn
  FROM polar),
sample AS (SELECT review_id, rating_group, clean_text_norm FROM ranked WHERE rn <= 100000),
base AS (SELECT * FROM sample),
toks AS (SELECT review_id, rating_group, unnest(string_split(clean_text_norm, ' ')) AS token FROM base),
content AS (
  SELECT review_id, rating_group, token FROM toks
  WHERE length(token) >= 3 AND NOT regexp_full_match(token, '[0-9]+')
    AND token NOT IN (SELECT word FROM lexicons WHERE lexicon = 'stop')),
n AS (SELECT rating_group, count(*) AS n_reviews FROM base GROUP BY rating_group),
c AS (SELECT rating_group, count(*) AS h FROM content WHERE token IN (SELECT word FROM lexicons WHERE lexicon = 'complaint') GROUP BY rating_group),
p AS (SELECT rating_group, count(*) AS h FROM content WHERE token IN (SELECT word FROM lexicons WHERE lexicon = 'positive') GROUP BY rating_group),
s AS (SELECT n.rating_group, coalesce(c.h, 0) / n.n_reviews AS cr, coalesce(p.h, 0) / n.n_reviews AS pr
      FROM n LEFT JOIN c USING (rating_group) LEFT JOIN p USING (rating_group)),
o AS (SELECT *, CAST(row_number() OVER (ORDER BY rating_group) AS INTEGER) AS position FROM s)
SELECT position, rating_group AS label, 'complaint_hits_per_review' AS series, cr AS value FROM o
UNION ALL SELECT position, rating_group, 'positive_hits_per_review', pr FROM o
