-- Days and posts with at least three new likes and three times the daily average of the seven days before.
WITH r AS (SELECT DISTINCT seq, user_id, post_id, created_at FROM like_requests),
fresh AS (
  SELECT user_id, post_id, arg_min(created_at, seq) AS created_at FROM r
  WHERE user_id IN (SELECT user_id FROM users) AND post_id IN (SELECT post_id FROM posts)
    AND NOT EXISTS (SELECT 1 FROM likes l WHERE l.user_id = r.user_id AND l.post_id = r.post_id)
  GROUP BY user_id, post_id
), n AS (
  SELECT CAST(created_at AS DATE) AS day, post_id, count(*) AS n_likes FROM fresh GROUP BY ALL
), b AS (
  SELECT n.day, n.post_id, n.n_likes, CAST(coalesce(sum(e.n_likes), 0) AS BIGINT) AS n_before
  FROM n LEFT JOIN n e ON e.post_id = n.post_id AND e.day BETWEEN n.day - 7 AND n.day - 1 GROUP BY ALL
)
SELECT * FROM b WHERE n_likes >= 3 AND 7 * n_likes >= 3 * n_before
