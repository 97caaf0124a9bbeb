-- Rows whose stars is not a whole number from 1 to 5, with the problem.
SELECT review_id, date, stars,
       CASE WHEN stars IS NULL THEN 'missing' WHEN isnan(stars) THEN 'nan'
            WHEN stars >= 1 AND stars <= 5 THEN 'not_whole' ELSE 'out_of_range' END AS problem
FROM reviews WHERE stars IS NULL OR NOT stars IN (1, 2, 3, 4, 5)
