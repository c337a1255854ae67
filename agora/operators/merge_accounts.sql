WITH keyed AS (SELECT user_id, replace(strip_accents(lower(email)), 'đ', 'd') AS email FROM users),
firsts AS (SELECT email, min(user_id) AS stays FROM keyed WHERE email IS NOT NULL GROUP BY email),
accounts AS (SELECT user_id, min(stays) AS stays FROM keyed JOIN firsts USING (email) WHERE user_id > stays GROUP BY user_id),
l AS (
  SELECT like_id, coalesce(stays, l.user_id) AS owner, post_id, stays IS NOT NULL AS moved
  FROM likes l LEFT JOIN accounts a ON a.user_id = l.user_id
),
f AS (
  SELECT friendship_id, coalesce(a.stays, f.user_id) AS x, coalesce(b.stays, f.friend_id) AS y,
         a.stays IS NOT NULL OR b.stays IS NOT NULL AS moved
  FROM friends f LEFT JOIN accounts a ON a.user_id = f.user_id LEFT JOIN accounts b ON b.user_id = f.friend_id
),
judged AS (
  SELECT 'users' AS table_name, user_id AS row_id, true AS dropped, false AS moved FROM users JOIN accounts USING (user_id)
  UNION ALL SELECT 'posts', post_id, false, true FROM posts JOIN accounts USING (user_id)
  UNION ALL SELECT 'comments', comment_id, false, true FROM comments JOIN accounts USING (user_id)
  UNION ALL
  SELECT 'likes', like_id, owner IS NOT NULL AND post_id IS NOT NULL AND like_id > min(like_id) OVER (PARTITION BY owner, post_id), moved FROM l
  UNION ALL
  SELECT 'friends', friendship_id,
         x IS NOT NULL AND y IS NOT NULL
         AND (x = y OR friendship_id > min(friendship_id) OVER (PARTITION BY least(x, y), greatest(x, y), x IS NULL OR y IS NULL)), moved
  FROM f
)
SELECT table_name, row_id, CASE WHEN dropped THEN 'DROPPED' ELSE 'MOVED' END AS outcome FROM judged WHERE dropped OR moved
