-- Low- and high-rated rows with normalised text and its length.
SELECT review_id, stars, CASE WHEN stars IN (1, 2) THEN 'low' ELSE 'high' END AS rating_group,
       CAST(length(trim(regexp_replace(clean_text, '[ \t\n\x0B\f\r]+', ' ', 'g'))) AS INTEGER) AS char_count,
       trim(regexp_replace(clean_text, '[ \t\n\x0B\f\r]+', ' ', 'g')) AS clean_text_norm
FROM reviews WHERE stars IN (1, 2, 4, 5)
