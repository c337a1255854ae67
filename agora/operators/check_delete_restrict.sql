-- Child rows blocking a plain delete of each listed user.
WITH ids AS (SELECT user_id FROM users WHERE user_id IN (SELECT user_id FROM erase_requests)),
refs AS (
  SELECT 'posts' AS child_table, 'user_id' AS child_column, user_id AS id FROM posts
  UNION ALL SELECT 'comments', 'user_id', user_id FROM comments
  UNION ALL SELECT 'likes', 'user_id', user_id FROM likes
  UNION ALL SELECT 'friends', 'user_id', user_id FROM friends
  UNION ALL SELECT 'friends', 'friend_id', friend_id FROM friends
)
SELECT id, child_table, child_column, count(*) AS n_rows FROM refs WHERE id IN (SELECT user_id FROM ids)
GROUP BY id, child_table, child_column
