-- One log row per post written by a listed user, log ids increasing with post_id.
SELECT row_number() OVER (ORDER BY post_id) AS log_id, post_id, content AS post_content,
       TIMESTAMPTZ '2025-02-01 00:00:00+00' AS deleted_at
FROM posts
WHERE user_id IN (SELECT user_id FROM erase_requests WHERE user_id IS NOT NULL)
