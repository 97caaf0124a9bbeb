-- Code points of the normalised text.
SELECT review_id, CAST(length(trim(regexp_replace(clean_text, '[ \t\n\x0B\f\r]+', ' ', 'g'))) AS INTEGER) AS char_count
FROM reviews
