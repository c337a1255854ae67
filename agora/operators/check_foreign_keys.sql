-- Non-NULL references without a parent row.
SELECT 'posts' AS table_name, 'user_id' AS column_name, post_id AS row_id, user_id AS missing_id FROM posts WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
UNION ALL SELECT 'comments', 'post_id', comment_id, post_id FROM comments WHERE post_id IS NOT NULL AND post_id NOT IN (SELECT post_id FROM posts WHERE post_id IS NOT NULL)
UNION ALL SELECT 'comments', 'user_id', comment_id, user_id FROM comments WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
UNION ALL SELECT 'likes', 'post_id', like_id, post_id FROM likes WHERE post_id IS NOT NULL AND post_id NOT IN (SELECT post_id FROM posts WHERE post_id IS NOT NULL)
UNION ALL SELECT 'likes', 'user_id', like_id, user_id FROM likes WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
UNION ALL SELECT 'friends', 'user_id', friendship_id, user_id FROM friends WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
UNION ALL SELECT 'friends', 'friend_id', friendship_id, friend_id FROM friends WHERE friend_id IS NOT NULL AND friend_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
