-- Mean review length per rating group.
WITH p AS (SELECT CASE WHEN stars IN (1, 2) THEN 'low' ELSE 'high' END AS g,
                  length(trim(regexp_replace(clean_text, '[ \t\n\x0B\f\r]+', ' ', 'g'))) AS n
           FROM reviews WHERE stars IN (1, 2, 4, 5)),
a AS (SELECT g, avg(n) AS v FROM p GROUP BY g)
SELECT CAST(row_number() OVER (ORDER BY g) AS INTEGER) AS position, g AS label, 'avg_chars' AS series, v AS value FROM a
