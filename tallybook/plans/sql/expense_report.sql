WITH e AS (
  SELECT user_id, coalesce(category, 'Uncategorized') AS category, sum(coalesce(amount, 0)) AS amount
  FROM ledger_entries WHERE coalesce(txn_type, 'Expense') = 'Expense' GROUP BY ALL
),
u AS (
  SELECT l.user_id, coalesce(sum(e.amount), 0) AS total, min(e.amount) AS low
  FROM (SELECT DISTINCT user_id FROM ledger_entries) l LEFT JOIN e USING (user_id) GROUP BY l.user_id
)
SELECT e.user_id, 'category' AS level, e.category, CAST(round(e.amount, 2) AS DECIMAL(38,2)) AS amount,
       CASE WHEN u.total <> 0 AND u.low >= 0 THEN CAST(
         CAST((2000 * CAST(e.amount * 10000 AS HUGEINT) + CAST(u.total * 10000 AS HUGEINT))
              // (2 * CAST(u.total * 10000 AS HUGEINT)) AS DECIMAL(6,0)) / 10 AS DECIMAL(4,1)) END AS pct
FROM e JOIN u USING (user_id)
UNION ALL
SELECT user_id, 'total', NULL, CAST(round(total, 2) AS DECIMAL(38,2)), CAST(NULL AS DECIMAL(4,1)) FROM u
