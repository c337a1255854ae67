-- Posts whose stored counters differ from a recount (NULL counts as differing).
WITH r AS (
  SELECT p.post_id, p.like_count AS old_like_count, coalesce(l.n, 0) AS new_like_count,
         p.comment_count AS old_comment_count, coalesce(c.n, 0) AS new_comment_count
  FROM posts p
  LEFT JOIN (SELECT post_id, count(*) AS n FROM likes GROUP BY post_id) l ON l.post_id = p.post_id
  LEFT JOIN (SELECT post_id, count(*) AS n FROM comments GROUP BY post_id) c ON c.post_id = p.post_id
)
SELECT post_id, old_like_count, CAST(new_like_count AS BIGINT) AS new_like_count,
       old_comment_count, CAST(new_comment_count AS BIGINT) AS new_comment_count
FROM r
WHERE old_like_count IS DISTINCT FROM new_like_count OR old_comment_count IS DISTINCT FROM new_comment_count
