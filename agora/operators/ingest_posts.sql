-- Post requests judged by the first failing rule; accepted ones numbered after the largest post id.
WITH j AS (
  SELECT r.seq,
         CASE WHEN r.user_id IS NULL OR r.content IS NULL THEN 'NULL_VALUE'
              WHEN strlen(r.content) > 65535 THEN 'TOO_LONG'
              WHEN r.user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL) THEN 'UNKNOWN_USER'
              ELSE 'ACCEPTED' END AS verdict
  FROM post_requests r
)
SELECT seq, verdict,
       CASE WHEN verdict = 'ACCEPTED'
            THEN (SELECT max(post_id) FROM posts) + row_number() OVER (PARTITION BY verdict = 'ACCEPTED' ORDER BY seq)
       END AS new_id
FROM j
