-- Postings: folded content split into runs of letters, digits and underscore of 3 to 84 characters.
WITH t AS (
  SELECT post_id, unnest(regexp_extract_all(replace(strip_accents(lower(content)), 'đ', 'd'), '[\p{L}\p{N}_]+')) AS term
  FROM posts WHERE post_id IS NOT NULL AND content IS NOT NULL
)
SELECT term, post_id, count(*) AS tf FROM t WHERE length(term) BETWEEN 3 AND 84 GROUP BY term, post_id
