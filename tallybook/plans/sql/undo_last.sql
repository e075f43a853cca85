WITH k AS (SELECT user_id, count(DISTINCT seq) AS clicks FROM undo_requests GROUP BY user_id),
r AS (
  SELECT l.user_id, l.entry_id, row_number() OVER (PARTITION BY l.user_id ORDER BY l.entry_id DESC) AS from_top
  FROM ledger_entries l
)
SELECT r.user_id, r.entry_id FROM r JOIN k USING (user_id) WHERE r.from_top <= k.clicks
