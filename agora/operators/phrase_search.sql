-- Top ten posts per search request by the number of places where its words stand as one run.
WITH p AS MATERIALIZED (
  SELECT post_id, regexp_extract_all(replace(strip_accents(lower(content)), 'đ', 'd'), '[\p{L}\p{N}_]+') AS words
  FROM search_posts WHERE content IS NOT NULL
), q AS MATERIALIZED (
  SELECT seq, regexp_extract_all(replace(strip_accents(lower(query)), 'đ', 'd'), '[\p{L}\p{N}_]+') AS phrase
  FROM search_requests WHERE query IS NOT NULL
), place AS MATERIALIZED (
  SELECT post_id, words, unnest(range(1, len(words) + 1)) AS i FROM p
), m AS (
  SELECT phrase, post_id, count(*) AS n_matches
  FROM (SELECT DISTINCT phrase FROM q WHERE len(phrase) > 0) JOIN place ON words[i] = phrase[1]
  WHERE words[i : i + len(phrase) - 1] = phrase
  GROUP BY ALL
)
SELECT seq, CAST(row_number() OVER (PARTITION BY seq ORDER BY n_matches DESC, post_id) AS INTEGER) AS rank, post_id, n_matches
FROM q JOIN m USING (phrase) QUALIFY rank <= 10
