WITH k AS (SELECT user_id, count(DISTINCT seq) AS clicks FROM undo_requests GROUP BY user_id),
r AS (
  SELECT l.*, row_number() OVER (PARTITION BY l.user_id ORDER BY l.entry_id DESC) AS from_top
  FROM ledger_entries l
),
kept AS (SELECT r.* FROM r LEFT JOIN k USING (user_id) WHERE k.clicks IS NULL OR r.from_top > k.clicks),
last AS (SELECT entry_id, arg_max(category, seq) AS category FROM category_edits GROUP BY entry_id)
SELECT kept.entry_id, kept.user_id, kept.amount, kept.description,
       CASE WHEN last.entry_id IS NOT NULL THEN last.category ELSE kept.category END AS category,
       kept.txn_type, kept.ts
FROM kept LEFT JOIN last USING (entry_id)
