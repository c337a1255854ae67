-- Per day with activity, the different users active that day, in the last 7 and in the last 30 days.
WITH a AS (
  SELECT DISTINCT user_id, CAST(created_at AS DATE) AS day FROM (
    SELECT user_id, created_at FROM posts UNION ALL SELECT user_id, created_at FROM comments UNION ALL SELECT user_id, created_at FROM likes)
  WHERE created_at IS NOT NULL AND user_id IN (SELECT user_id FROM users)
)
SELECT day, n_day,
       (SELECT count(DISTINCT user_id) FROM a WHERE a.day BETWEEN d.day - 6 AND d.day) AS n_week,
       (SELECT count(DISTINCT user_id) FROM a WHERE a.day BETWEEN d.day - 29 AND d.day) AS n_month
FROM (SELECT day, count(*) AS n_day FROM a GROUP BY day) d
