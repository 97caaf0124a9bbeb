WITH freqs AS (
-- Content word occurrences and reviews per group over all polar rows.
WITH polar AS (
  SELECT review_id, stars, CASE WHEN stars IN (1, 2) THEN 'low' ELSE 'high' END AS rating_group,
         trim(regexp_replace(clean_text, '[ \t\n\x0B\f\r]+', ' ', 'g')) AS clean_text_norm
  FROM reviews WHERE stars IN (1, 2, 4, 5)),
toks AS (SELECT review_id, rating_group, unnest(string_split(clean_text_norm, ' ')) AS token FROM polar),
content AS (
  SELECT review_id, rating_group, token FROM toks
  WHERE length(token) >= 3 AND NOT regexp_full_match(token, '[0-9]+')
    AND token NOT IN (SELECT word FROM lexicons WHERE lexicon = 'stop'))
SELECT rating_group, token, count(*) AS count, count(DISTINCT review_id) AS n_reviews FROM content GROUP BY rating_group, token
), words AS (
  SELECT token, coalesce(sum("count") FILTER (rating_group = 'low'), 0)::BIGINT AS low_count,
    coalesce(sum("count") FILTER (rating_group = 'high'), 0)::BIGINT AS high_count
  FROM freqs GROUP BY token
), totals AS (SELECT sum(low_count) AS l, sum(high_count) AS h, count(*) AS v FROM words), ratios AS (
  SELECT token, low_count, high_count, ln((low_count + 1) / (l + v)) - ln((high_count + 1) / (h + v)) AS log_ratio
  FROM words, totals
)
SELECT *, log_ratio / sqrt(1 / (low_count + 1) + 1 / (high_count + 1)) AS z_score FROM ratios
