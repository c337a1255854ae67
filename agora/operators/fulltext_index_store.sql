-- Per term of the search posts: posts holding it, occurrences, and log10(posts with content / posts holding it).
WITH t AS (
  SELECT post_id, unnest(regexp_extract_all(replace(strip_accents(lower(content)), 'đ', 'd'), '[\p{L}\p{N}_]+')) AS term
  FROM search_posts WHERE content IS NOT NULL
)
SELECT term, count(DISTINCT post_id) AS n_posts, count(*) AS n_occurrences,
       log10((SELECT count(content) FROM search_posts) / count(DISTINCT post_id)) AS idf
FROM t WHERE length(term) BETWEEN 3 AND 84 GROUP BY term
