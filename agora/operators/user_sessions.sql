-- Sessions of each user over the three request feeds: a break of 12 hours starts a new one.
WITH a AS (
  SELECT user_id, created_at AS t, 1 AS p, 0 AS c, 0 AS l FROM post_requests
  UNION ALL SELECT user_id, created_at, 0, 1, 0 FROM comment_requests
  UNION ALL SELECT user_id, created_at, 0, 0, 1 FROM (SELECT DISTINCT ON (seq) * FROM like_requests)
), s AS (
  SELECT *, sum(CASE WHEN t - before < INTERVAL 12 HOUR THEN 0 ELSE 1 END) OVER (PARTITION BY user_id ORDER BY t, n) AS no
  FROM (SELECT *, lag(t) OVER (PARTITION BY user_id ORDER BY t, n) AS before
        FROM (SELECT *, row_number() OVER () AS n FROM a WHERE user_id IS NOT NULL))
)
SELECT user_id, min(t) AS started_at, max(t) AS ended_at, CAST(sum(p) AS BIGINT) AS n_posts,
       CAST(sum(c) AS BIGINT) AS n_comments, CAST(sum(l) AS BIGINT) AS n_likes
FROM s GROUP BY user_id, no
