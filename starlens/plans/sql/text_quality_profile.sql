-- Missing, empty, blank, non-ASCII and very long review texts.
SELECT count(*) AS n_rows, count(*) FILTER (WHERE clean_text IS NULL) AS n_null,
       count(*) FILTER (WHERE length(clean_text) = 0) AS n_empty,
       count(*) FILTER (WHERE length(clean_text) > 0 AND regexp_full_match(clean_text, '[ \t\n\x0B\f\r]+')) AS n_blank,
       count(*) FILTER (WHERE regexp_matches(clean_text, '[^\x00-\x7F]')) AS n_non_ascii,
       count(*) FILTER (WHERE length(clean_text) > 10000) AS n_over_10000,
       CAST(max(length(clean_text)) AS INTEGER) AS max_chars
FROM reviews
