-- Comment requests judged by the first failing rule; accepted ones numbered after the largest comment id.
WITH j AS (
  SELECT r.seq,
         CASE WHEN r.post_id IS NULL OR r.user_id IS NULL OR r.content IS NULL THEN 'NULL_VALUE'
              WHEN strlen(r.content) > 65535 THEN 'TOO_LONG'
              WHEN r.post_id NOT IN (SELECT post_id FROM posts WHERE post_id IS NOT NULL) THEN 'UNKNOWN_POST'
              WHEN r.user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL) THEN 'UNKNOWN_USER'
              ELSE 'ACCEPTED' END AS verdict
  FROM comment_requests r
)
SELECT seq, verdict,
       CASE WHEN verdict = 'ACCEPTED'
            THEN (SELECT max(comment_id) FROM comments) + row_number() OVER (PARTITION BY verdict = 'ACCEPTED' ORDER BY seq)
       END AS new_id
FROM j
