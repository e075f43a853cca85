WITH r AS (
  SELECT user_id, coalesce(amount, 0) AS amount, coalesce(txn_type, 'Expense') AS t, ts FROM ledger_entries
),
p AS (
  SELECT 'all' AS period, * FROM r
  UNION ALL SELECT 'month', * FROM r WHERE ts >= TIMESTAMP '2025-04-01 00:00:00' AND ts < TIMESTAMP '2025-05-01 00:00:00'
  UNION ALL SELECT 'week', * FROM r WHERE weekofyear(ts) = 16
),
s AS (
  SELECT period, user_id,
         coalesce(sum(amount) FILTER (WHERE t = 'Income'), 0) AS income,
         coalesce(sum(amount) FILTER (WHERE t = 'Expense'), 0) AS expense
  FROM p GROUP BY period, user_id
)
SELECT period, user_id, 'Income' AS measure, CAST(round(income, 2) AS DECIMAL(38,2)) AS amount FROM s
UNION ALL SELECT period, user_id, 'Expense', CAST(round(expense, 2) AS DECIMAL(38,2)) FROM s
UNION ALL SELECT period, user_id, 'Balance', CAST(round(income - expense, 2) AS DECIMAL(38,2)) FROM s
