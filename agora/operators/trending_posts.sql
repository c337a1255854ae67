-- Per UTC day, the ten posts with the most new likes: the first valid request of each pair that is not stored yet.
WITH r AS (SELECT DISTINCT seq, user_id, post_id, created_at FROM like_requests),
fresh AS (
  SELECT user_id, post_id, arg_min(created_at, seq) AS created_at FROM r
  WHERE user_id IN (SELECT user_id FROM users) AND post_id IN (SELECT post_id FROM posts)
    AND NOT EXISTS (SELECT 1 FROM likes l WHERE l.user_id = r.user_id AND l.post_id = r.post_id)
  GROUP BY user_id, post_id
), n AS (
  SELECT CAST(created_at AS DATE) AS day, post_id, count(*) AS n_likes FROM fresh GROUP BY ALL
)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY n_likes DESC, post_id) AS INTEGER) AS rank, post_id, n_likes
FROM n QUALIFY rank <= 10
