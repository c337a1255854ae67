-- Valid changes folded one at a time in seq order per post and counter (recursive form).
WITH RECURSIVE c AS (
  SELECT DISTINCT seq, post_id, kind, delta FROM counter_changes
  WHERE post_id IN (SELECT post_id FROM posts) AND kind IN ('like', 'comment') AND delta IN (1, -1)
), o AS (
  SELECT *, row_number() OVER (PARTITION BY post_id, kind ORDER BY seq) AS k FROM c
), start AS (
  SELECT post_id, 'like' AS kind, like_count AS v FROM posts
  UNION ALL SELECT post_id, 'comment', comment_count FROM posts
), f(post_id, kind, v, k) AS (
  SELECT post_id, kind, v, CAST(0 AS BIGINT) FROM start WHERE (post_id, kind) IN (SELECT post_id, kind FROM o)
  UNION ALL
  SELECT f.post_id, f.kind,
         CASE WHEN o.delta = 1 THEN f.v + 1 WHEN f.v > 0 THEN f.v - 1 ELSE 0 END,
         o.k
  FROM f JOIN o ON o.post_id = f.post_id AND o.kind = f.kind AND o.k = f.k + 1
), last AS (
  SELECT f.post_id, f.kind, f.v
  FROM f JOIN (SELECT post_id, kind, max(k) AS mk FROM f GROUP BY post_id, kind) m
    ON m.post_id = f.post_id AND m.kind = f.kind AND m.mk = f.k
)
SELECT p.post_id,
       CAST(CASE WHEN l.post_id IS NULL THEN p.like_count ELSE l.v END AS BIGINT) AS like_count,
       CAST(CASE WHEN m.post_id IS NULL THEN p.comment_count ELSE m.v END AS BIGINT) AS comment_count
FROM posts p
LEFT JOIN last l ON l.post_id = p.post_id AND l.kind = 'like'
LEFT JOIN last m ON m.post_id = p.post_id AND m.kind = 'comment'
WHERE l.post_id IS NOT NULL OR m.post_id IS NOT NULL
