-- Every post, removed when a listed user wrote it.
SELECT post_id, user_id,
       coalesce(user_id IN (SELECT user_id FROM erase_requests WHERE user_id IS NOT NULL), false) AS removed
FROM posts
