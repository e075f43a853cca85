WITH r AS (
  SELECT user_id, coalesce(amount, 0) AS amount, coalesce(txn_type, 'Expense') AS t, ts FROM ledger_entries
),
p AS (
  SELECT 'all' AS period, * FROM r
  UNION ALL SELECT 'month', * FROM r WHERE ts >= TIMESTAMP '2025-04-01 00:00:00' AND ts < TIMESTAMP '2025-05-01 00:00:00'
  UNION ALL SELECT 'week', * FROM r WHERE weekofyear(ts) = 16
),
o AS (
  SELECT period, 'All' AS txn_option, user_id, amount FROM p
  UNION ALL SELECT period, t, user_id, amount FROM p WHERE t IN ('Expense', 'Income')
)
SELECT period, txn_option, user_id, CAST(round(sum(amount), 2) AS DECIMAL(38,2)) AS total
FROM o GROUP BY period, txn_option, user_id
