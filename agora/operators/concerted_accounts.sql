-- Pairs of accounts that share at least three liked posts and half of all posts that either likes.
WITH g AS (
  SELECT DISTINCT user_id AS account, post_id FROM (
    SELECT user_id, post_id FROM likes UNION ALL SELECT user_id, post_id FROM like_requests)
  WHERE user_id IS NOT NULL AND post_id IS NOT NULL
), n AS (SELECT account, count(*) AS n FROM g GROUP BY account),
c AS (
  SELECT a.account AS account_a, b.account AS account_b, count(*) AS n_common
  FROM g a JOIN g b ON a.post_id = b.post_id AND a.account < b.account GROUP BY ALL
)
SELECT account_a, account_b, n_common, n_common / (x.n + y.n - n_common) AS similarity
FROM c JOIN n x ON x.account = account_a JOIN n y ON y.account = account_b
WHERE n_common >= 3 AND similarity >= 0.5
