-- Every comment, removed when written by a listed user or on a listed user's post.
WITH ids AS (SELECT user_id FROM erase_requests WHERE user_id IS NOT NULL),
gone AS (SELECT post_id FROM posts WHERE user_id IN (SELECT user_id FROM ids))
SELECT comment_id, post_id, user_id,
       coalesce(user_id IN (SELECT user_id FROM ids) OR post_id IN (SELECT post_id FROM gone), false) AS removed
FROM comments
