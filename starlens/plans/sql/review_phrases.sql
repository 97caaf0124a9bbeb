-- Two-word phrases per rating group, with the count that their single words suggest.
WITH t AS (
  SELECT CASE WHEN stars <= 2 THEN 'low' ELSE 'high' END AS rating_group,
         string_split(trim(regexp_replace(clean_text, '[ \t\n\x0B\f\r]+', ' ', 'g')), ' ') AS words
  FROM reviews WHERE stars IN (1, 2, 4, 5) AND clean_text IS NOT NULL),
pairs AS (SELECT rating_group, unnest(words[:-2]) AS first_word, unnest(words[2:]) AS second_word FROM t WHERE len(words) > 1),
kept AS (
  SELECT * FROM pairs
  WHERE length(first_word) >= 3 AND length(second_word) >= 3
    AND NOT regexp_full_match(first_word, '[0-9]+') AND NOT regexp_full_match(second_word, '[0-9]+')
    AND first_word NOT IN (SELECT word FROM lexicons WHERE lexicon = 'stop' AND word IS NOT NULL)
    AND second_word NOT IN (SELECT word FROM lexicons WHERE lexicon = 'stop' AND word IS NOT NULL)),
counted AS (SELECT rating_group, first_word, second_word, count(*) AS count FROM kept GROUP BY ALL),
expected AS (
  SELECT *, sum(count) OVER (PARTITION BY rating_group, first_word)::DOUBLE
            * sum(count) OVER (PARTITION BY rating_group, second_word)::DOUBLE
            / sum(count) OVER (PARTITION BY rating_group)::DOUBLE AS expected
  FROM counted)
SELECT *, (count - expected) / sqrt(count) AS t_score FROM expected
