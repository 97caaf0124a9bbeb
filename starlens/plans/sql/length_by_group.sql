-- Length statistics per rating group of the polar rows.
WITH p AS (SELECT CASE WHEN stars IN (1, 2) THEN 'low' ELSE 'high' END AS rating_group,
                  length(trim(regexp_replace(clean_text, '[ \t\n\x0B\f\r]+', ' ', 'g'))) AS char_count
           FROM reviews WHERE stars IN (1, 2, 4, 5))
SELECT rating_group, avg(char_count) AS avg_chars, CAST(quantile_disc(char_count, 0.5) AS INTEGER) AS median_chars,
       stddev_samp(char_count) AS std_chars, count(*) AS n
FROM p GROUP BY rating_group ORDER BY rating_group
