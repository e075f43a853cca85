WITH r AS (
  SELECT user_id, coalesce(amount, 0) AS amount, coalesce(txn_type, 'Expense') AS t, ts
  FROM ledger_entries
),
p AS (
  SELECT 'all' AS period, * FROM r
  UNION ALL SELECT 'month', * FROM r WHERE ts >= TIMESTAMP '2025-04-01 00:00:00' AND ts < TIMESTAMP '2025-05-01 00:00:00'
  UNION ALL SELECT 'week', * FROM r WHERE weekofyear(ts) = 16
),
u AS (SELECT DISTINCT user_id FROM ledger_entries),
k AS (SELECT * FROM (VALUES ('all'), ('month'), ('week')) v(period)),
s AS (
  SELECT k.period, u.user_id,
         coalesce(sum(p.amount) FILTER (WHERE p.t = 'Income'), 0) AS income,
         coalesce(sum(p.amount) FILTER (WHERE p.t = 'Expense'), 0) AS expense
  FROM u CROSS JOIN k LEFT JOIN p ON p.user_id = u.user_id AND p.period = k.period
  GROUP BY k.period, u.user_id
)
SELECT period, user_id,
       CAST(round(income, 2) AS DECIMAL(38,2)) AS income,
       CAST(round(expense, 2) AS DECIMAL(38,2)) AS expense,
       CAST(round(income - expense, 2) AS DECIMAL(38,2)) AS net,
       CASE WHEN income - expense > 0 THEN 'surplus' WHEN income - expense < 0 THEN 'deficit' ELSE 'balanced' END AS status
FROM s
