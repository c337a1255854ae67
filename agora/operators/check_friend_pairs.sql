-- Stored edges the friend guard would refuse, judged against all earlier edges in friendship_id order.
WITH e AS (
  SELECT friendship_id, user_id, friend_id FROM friends
  WHERE friendship_id IS NOT NULL AND user_id IS NOT NULL AND friend_id IS NOT NULL
), j AS (
  SELECT e.friendship_id,
         CASE WHEN e.user_id = e.friend_id THEN 'SELF_REQUEST'
              WHEN EXISTS (SELECT 1 FROM e x WHERE x.friendship_id < e.friendship_id AND x.user_id <> x.friend_id
                           AND x.user_id = e.user_id AND x.friend_id = e.friend_id) THEN 'DUPLICATE_REQUEST'
              WHEN EXISTS (SELECT 1 FROM e x WHERE x.friendship_id < e.friendship_id AND x.user_id <> x.friend_id
                           AND x.user_id = e.friend_id AND x.friend_id = e.user_id) THEN 'REVERSE_REQUEST'
         END AS problem,
         CASE WHEN e.user_id = e.friend_id THEN NULL
              ELSE (SELECT min(x.friendship_id) FROM e x WHERE x.user_id <> x.friend_id
                    AND ((x.user_id = e.user_id AND x.friend_id = e.friend_id)
                      OR (x.user_id = e.friend_id AND x.friend_id = e.user_id))) END AS first_id
  FROM e
)
SELECT friendship_id, problem, CAST(first_id AS BIGINT) AS first_id FROM j WHERE problem IS NOT NULL
