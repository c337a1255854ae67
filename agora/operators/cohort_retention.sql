WITH actions AS (
  SELECT user_id, created_at FROM posts
  UNION ALL SELECT user_id, created_at FROM likes
  UNION ALL SELECT user_id, created_at FROM comments
), cohorts AS (
  SELECT user_id, CAST(date_trunc('month', created_at) AS DATE) AS cohort FROM users WHERE created_at IS NOT NULL
), active AS (
  SELECT c.cohort, CAST(date_diff('month', c.cohort, CAST(date_trunc('month', a.created_at) AS DATE)) AS INT) AS month_no,
         count(DISTINCT c.user_id) AS n_active
  FROM cohorts c JOIN actions a ON a.user_id = c.user_id
  WHERE a.created_at IS NOT NULL
  GROUP BY ALL
)
SELECT cohort, month_no, (SELECT count(*) FROM cohorts c WHERE c.cohort = active.cohort) AS n_users, n_active
FROM active WHERE month_no >= 0
