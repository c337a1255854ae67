-- Every edge, removed when a listed user sent or received it.
WITH ids AS (SELECT user_id FROM erase_requests WHERE user_id IS NOT NULL)
SELECT friendship_id, user_id, friend_id,
       coalesce(user_id IN (SELECT user_id FROM ids) OR friend_id IN (SELECT user_id FROM ids), false) AS removed
FROM friends
