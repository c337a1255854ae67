-- Comment counters after removing, one at a time with the zero floor, the comments erasure removes.
WITH ids AS (SELECT user_id FROM erase_requests WHERE user_id IS NOT NULL),
gone AS (SELECT post_id FROM posts WHERE user_id IN (SELECT user_id FROM ids)),
n AS (SELECT post_id, count(*) AS n FROM comments
      WHERE user_id IN (SELECT user_id FROM ids) OR post_id IN (SELECT post_id FROM gone) GROUP BY post_id)
SELECT p.post_id, p.like_count,
       CASE WHEN n.n IS NULL THEN p.comment_count ELSE greatest(coalesce(p.comment_count, 0) - n.n, 0) END AS comment_count
FROM posts p LEFT JOIN n ON n.post_id = p.post_id
