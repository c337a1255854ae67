-- Distinct like requests: a valid request is accepted unless its pair is stored or asked by an earlier valid request.
WITH r AS (SELECT DISTINCT seq, user_id, post_id FROM like_requests),
v AS (
  SELECT r.*,
         CASE WHEN r.user_id IS NULL OR r.post_id IS NULL THEN 'NULL_VALUE'
              WHEN r.post_id NOT IN (SELECT post_id FROM posts WHERE post_id IS NOT NULL) THEN 'UNKNOWN_POST'
              WHEN r.user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL) THEN 'UNKNOWN_USER'
              WHEN EXISTS (SELECT 1 FROM likes l WHERE l.user_id = r.user_id AND l.post_id = r.post_id) THEN 'DUPLICATE_LIKE'
         END AS pre
  FROM r
), j AS (
  SELECT v.seq,
         coalesce(v.pre, CASE WHEN EXISTS (SELECT 1 FROM v w WHERE w.pre IS NULL AND w.user_id = v.user_id
                                           AND w.post_id = v.post_id AND w.seq < v.seq)
                              THEN 'DUPLICATE_LIKE' ELSE 'ACCEPTED' END) AS verdict
  FROM v
)
SELECT seq, verdict,
       CASE WHEN verdict = 'ACCEPTED'
            THEN (SELECT max(like_id) FROM likes) + row_number() OVER (PARTITION BY verdict = 'ACCEPTED' ORDER BY seq)
       END AS new_id
FROM j
