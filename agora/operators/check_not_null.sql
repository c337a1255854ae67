-- NULLs in required columns: one row per (table, column, row), row_id = the row's first column.
SELECT 'users' AS table_name, 'user_id' AS column_name, user_id AS row_id FROM users WHERE user_id IS NULL
UNION ALL SELECT 'users', 'username', user_id FROM users WHERE username IS NULL
UNION ALL SELECT 'users', 'password', user_id FROM users WHERE password IS NULL
UNION ALL SELECT 'users', 'email', user_id FROM users WHERE email IS NULL
UNION ALL SELECT 'posts', 'post_id', post_id FROM posts WHERE post_id IS NULL
UNION ALL SELECT 'posts', 'user_id', post_id FROM posts WHERE user_id IS NULL
UNION ALL SELECT 'posts', 'content', post_id FROM posts WHERE content IS NULL
UNION ALL SELECT 'comments', 'comment_id', comment_id FROM comments WHERE comment_id IS NULL
UNION ALL SELECT 'comments', 'post_id', comment_id FROM comments WHERE post_id IS NULL
UNION ALL SELECT 'comments', 'user_id', comment_id FROM comments WHERE user_id IS NULL
UNION ALL SELECT 'comments', 'content', comment_id FROM comments WHERE content IS NULL
UNION ALL SELECT 'likes', 'like_id', like_id FROM likes WHERE like_id IS NULL
UNION ALL SELECT 'likes', 'post_id', like_id FROM likes WHERE post_id IS NULL
UNION ALL SELECT 'likes', 'user_id', like_id FROM likes WHERE user_id IS NULL
UNION ALL SELECT 'friends', 'friendship_id', friendship_id FROM friends WHERE friendship_id IS NULL
UNION ALL SELECT 'friends', 'user_id', friendship_id FROM friends WHERE user_id IS NULL
UNION ALL SELECT 'friends', 'friend_id', friendship_id FROM friends WHERE friend_id IS NULL
