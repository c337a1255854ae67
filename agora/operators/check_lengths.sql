-- Strings over their declared size: characters for names, emails, passwords and status; UTF-8 bytes for content.
SELECT 'users' AS table_name, 'username' AS column_name, user_id AS row_id, CAST(length(username) AS BIGINT) AS actual, CAST(50 AS BIGINT) AS allowed FROM users WHERE length(username) > 50
UNION ALL SELECT 'users', 'password', user_id, length(password), 255 FROM users WHERE length(password) > 255
UNION ALL SELECT 'users', 'email', user_id, length(email), 100 FROM users WHERE length(email) > 100
UNION ALL SELECT 'posts', 'content', post_id, strlen(content), 65535 FROM posts WHERE strlen(content) > 65535
UNION ALL SELECT 'comments', 'content', comment_id, strlen(content), 65535 FROM comments WHERE strlen(content) > 65535
UNION ALL SELECT 'friends', 'status', friendship_id, length(status), 20 FROM friends WHERE length(status) > 20
