-- Copies per seq of the feeds that carry redelivered rows.
SELECT 'like_requests' AS feed, seq, count(*) AS n_copies FROM like_requests GROUP BY seq
UNION ALL
SELECT 'counter_changes', seq, count(*) FROM counter_changes GROUP BY seq
