-- Per user the ten unlinked people with the most friends in common, ties to the smaller id.
WITH edge AS (
  SELECT user_id AS a, friend_id AS b, status FROM friends
  UNION ALL SELECT friend_id, user_id, status FROM friends
), pal AS (
  SELECT DISTINCT a, b FROM edge
  WHERE lower(trim(status)) = 'accepted' AND a <> b
    AND a IN (SELECT user_id FROM users) AND b IN (SELECT user_id FROM users)
), shared AS (
  SELECT x.a AS user_id, y.b AS suggested_id, count(*) AS n_common
  FROM pal x JOIN pal y ON y.a = x.b AND y.b <> x.a
  GROUP BY ALL
)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY n_common DESC, suggested_id) AS INTEGER) AS rank,
       suggested_id, n_common
FROM shared WHERE NOT EXISTS (SELECT 1 FROM edge e WHERE e.a = shared.user_id AND e.b = shared.suggested_id)
QUALIFY rank <= 10
