WITH edges AS (
  SELECT user_id AS a, friend_id AS b FROM friends WHERE lower(trim(status)) = 'accepted'
), friendships AS (
  SELECT DISTINCT a AS user_id, b AS author_id
  FROM (SELECT a, b FROM edges UNION ALL SELECT b, a FROM edges)
  WHERE a <> b AND a IN (SELECT user_id FROM users) AND b IN (SELECT user_id FROM users)
)
SELECT f.user_id,
       CAST(row_number() OVER (PARTITION BY f.user_id ORDER BY p.created_at DESC NULLS LAST, p.post_id DESC) AS INT) AS rank,
       p.post_id, f.author_id, p.created_at
FROM friendships f JOIN posts p ON p.user_id = f.author_id
QUALIFY rank <= 20
