-- Per listed user, as if erased alone: rows erasure would remove from each table (zeros when unknown).
WITH ids AS (SELECT DISTINCT user_id FROM erase_requests WHERE user_id IS NOT NULL),
k AS (SELECT i.user_id, i.user_id IN (SELECT user_id FROM users) AS known FROM ids i)
SELECT k.user_id, k.known,
  CASE WHEN k.known THEN (SELECT count(*) FROM posts p WHERE p.user_id = k.user_id) ELSE 0 END AS posts,
  CASE WHEN k.known THEN (SELECT count(*) FROM likes l WHERE l.user_id = k.user_id
        OR l.post_id IN (SELECT post_id FROM posts p WHERE p.user_id = k.user_id)) ELSE 0 END AS likes,
  CASE WHEN k.known THEN (SELECT count(*) FROM comments c WHERE c.user_id = k.user_id
        OR c.post_id IN (SELECT post_id FROM posts p WHERE p.user_id = k.user_id)) ELSE 0 END AS comments,
  CASE WHEN k.known THEN (SELECT count(*) FROM friends f WHERE f.user_id = k.user_id OR f.friend_id = k.user_id) ELSE 0 END AS friends
FROM k
