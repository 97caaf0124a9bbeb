-- Token occurrences of every low- and high-rated review.
WITH polar AS (
  SELECT review_id, stars, CASE WHEN stars IN (1, 2) THEN 'low' ELSE 'high' END AS rating_group,
         trim(regexp_replace(clean_text, '[ \t\n\x0B\f\r]+', ' ', 'g')) AS clean_text_norm
  FROM reviews WHERE stars IN (1, 2, 4, 5))
SELECT review_id, rating_group, unnest(string_split(clean_text_norm, ' ')) AS token FROM polar
