-- Complaint and positive word hits per current review for each business category.
WITH cur AS (
  SELECT review_id, user_id, business_id, stars, clean_text, date FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY date DESC, stars DESC NULLS LAST,
                                 clean_text DESC NULLS LAST, user_id DESC NULLS LAST, business_id DESC NULLS LAST) AS rn
    FROM reviews) WHERE rn = 1),
base AS (SELECT review_id, business_id, trim(regexp_replace(clean_text, '[ \t\n\x0B\f\r]+', ' ', 'g')) AS t
         FROM cur WHERE business_id IS NOT NULL),
toks AS (SELECT business_id, unnest(string_split(t, ' ')) AS token FROM base),
content AS (
  SELECT business_id, token FROM toks
  WHERE length(token) >= 3 AND NOT regexp_full_match(token, '[0-9]+')
    AND token NOT IN (SELECT word FROM lexicons WHERE lexicon = 'stop')),
nb AS (SELECT business_id, count(*) AS n FROM base GROUP BY 1),
hb AS (SELECT business_id,
              count(*) FILTER (WHERE token IN (SELECT word FROM lexicons WHERE lexicon = 'complaint')) AS ch,
              count(*) FILTER (WHERE token IN (SELECT word FROM lexicons WHERE lexicon = 'positive')) AS ph
       FROM content GROUP BY 1),
cats AS (SELECT DISTINCT business_id, category FROM (SELECT business_id, unnest(categories) AS category FROM businesses)
         WHERE category IS NOT NULL AND business_id IS NOT NULL)
SELECT category, count(*) AS n_businesses, CAST(coalesce(sum(nb.n), 0) AS BIGINT) AS n_reviews,
       CAST(coalesce(sum(hb.ch), 0) AS BIGINT) AS complaint_word_hits, CAST(coalesce(sum(hb.ph), 0) AS BIGINT) AS positive_word_hits,
       coalesce(sum(hb.ch), 0) / nullif(coalesce(sum(nb.n), 0), 0) AS complaint_hits_per_review,
       coalesce(sum(hb.ph), 0) / nullif(coalesce(sum(nb.n), 0), 0) AS positive_hits_per_review
FROM cats LEFT JOIN nb USING (business_id) LEFT JOIN hb USING (business_id) GROUP BY category
