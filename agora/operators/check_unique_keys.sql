-- Key values held by two or more rows; usernames and emails compare without case and accents.
SELECT 'users' AS table_name, 'user_id' AS key_name, min(user_id) AS first_row_id, count(*) AS n_rows FROM users WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1
UNION ALL SELECT 'posts', 'post_id', min(post_id), count(*) FROM posts WHERE post_id IS NOT NULL GROUP BY post_id HAVING count(*) > 1
UNION ALL SELECT 'comments', 'comment_id', min(comment_id), count(*) FROM comments WHERE comment_id IS NOT NULL GROUP BY comment_id HAVING count(*) > 1
UNION ALL SELECT 'likes', 'like_id', min(like_id), count(*) FROM likes WHERE like_id IS NOT NULL GROUP BY like_id HAVING count(*) > 1
UNION ALL SELECT 'friends', 'friendship_id', min(friendship_id), count(*) FROM friends WHERE friendship_id IS NOT NULL GROUP BY friendship_id HAVING count(*) > 1
UNION ALL SELECT 'users', 'username', min(user_id), count(*) FROM users WHERE username IS NOT NULL GROUP BY replace(strip_accents(lower(username)), 'đ', 'd') HAVING count(*) > 1
UNION ALL SELECT 'users', 'email', min(user_id), count(*) FROM users WHERE email IS NOT NULL GROUP BY replace(strip_accents(lower(email)), 'đ', 'd') HAVING count(*) > 1
UNION ALL SELECT 'likes', 'user_post', min(like_id), count(*) FROM likes WHERE user_id IS NOT NULL AND post_id IS NOT NULL GROUP BY user_id, post_id HAVING count(*) > 1
