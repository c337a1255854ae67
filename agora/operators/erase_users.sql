-- Table sizes, id sums and counter sums after erasing every listed user at once.
WITH ids AS (SELECT DISTINCT user_id FROM erase_requests WHERE user_id IS NOT NULL),
gone_posts AS (SELECT post_id FROM posts WHERE user_id IN (SELECT user_id FROM ids)),
likes_gone AS (SELECT * FROM likes WHERE user_id IN (SELECT user_id FROM ids) OR post_id IN (SELECT post_id FROM gone_posts)),
comments_gone AS (SELECT * FROM comments WHERE user_id IN (SELECT user_id FROM ids) OR post_id IN (SELECT post_id FROM gone_posts)),
kept_posts AS (
  SELECT p.post_id,
         CASE WHEN nl.n IS NULL THEN p.like_count ELSE greatest(coalesce(p.like_count, 0) - nl.n, 0) END AS like_count,
         CASE WHEN nc.n IS NULL THEN p.comment_count ELSE greatest(coalesce(p.comment_count, 0) - nc.n, 0) END AS comment_count
  FROM posts p
  LEFT JOIN (SELECT post_id, count(*) AS n FROM likes_gone GROUP BY post_id) nl ON nl.post_id = p.post_id
  LEFT JOIN (SELECT post_id, count(*) AS n FROM comments_gone GROUP BY post_id) nc ON nc.post_id = p.post_id
  WHERE p.post_id NOT IN (SELECT post_id FROM gone_posts)
),
logs AS (SELECT row_number() OVER (ORDER BY post_id) AS log_id FROM gone_posts)
SELECT 'users' AS table_name, count(*) AS n_rows, CAST(sum(user_id) AS BIGINT) AS id_sum, CAST(NULL AS BIGINT) AS like_sum, CAST(NULL AS BIGINT) AS comment_sum
  FROM users WHERE user_id NOT IN (SELECT user_id FROM ids)
UNION ALL SELECT 'posts', count(*), CAST(sum(post_id) AS BIGINT), CAST(sum(like_count) AS BIGINT), CAST(sum(comment_count) AS BIGINT) FROM kept_posts
UNION ALL SELECT 'likes', count(*), CAST(sum(like_id) AS BIGINT), NULL, NULL FROM likes WHERE like_id NOT IN (SELECT like_id FROM likes_gone)
UNION ALL SELECT 'comments', count(*), CAST(sum(comment_id) AS BIGINT), NULL, NULL FROM comments WHERE comment_id NOT IN (SELECT comment_id FROM comments_gone)
UNION ALL SELECT 'friends', count(*), CAST(sum(friendship_id) AS BIGINT), NULL, NULL FROM friends
  WHERE NOT coalesce(user_id IN (SELECT user_id FROM ids) OR friend_id IN (SELECT user_id FROM ids), false)
UNION ALL SELECT 'post_logs', count(*), CAST(sum(log_id) AS BIGINT), NULL, NULL FROM logs
