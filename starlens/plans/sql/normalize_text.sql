-- White-space runs made one space, ends trimmed.
SELECT review_id, trim(regexp_replace(clean_text, '[ \t\n\x0B\f\r]+', ' ', 'g')) AS clean_text_norm FROM reviews
