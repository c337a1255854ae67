-- Likes and comments that each comment's post had just before the comment was written.
SELECT c.comment_id, c.post_id,
       (SELECT count(*) FROM likes l WHERE l.post_id = c.post_id AND l.created_at < c.created_at) AS n_likes,
       (SELECT count(*) FROM comments o WHERE o.post_id = c.post_id AND o.created_at < c.created_at) AS n_comments
FROM comments c
