WITH b AS (
  SELECT user_id, CAST(min(ts) AS DATE) AS lo, CAST(max(ts) AS DATE) AS hi,
         bool_or(ts >= TIMESTAMP '2025-04-01 00:00:00' AND ts < TIMESTAMP '2025-05-01 00:00:00') AS in_month,
         bool_or(weekofyear(ts) = 16) AS in_week
  FROM ledger_entries GROUP BY user_id
),
spine AS (
  SELECT 'all' AS period, user_id, CAST(d AS DATE) AS day
  FROM b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) g(d) WHERE b.lo IS NOT NULL
  UNION ALL
  SELECT 'month', user_id, CAST(d AS DATE) FROM b, generate_series(DATE '2025-04-01', DATE '2025-04-30', INTERVAL 1 DAY) g(d) WHERE b.in_month
  UNION ALL
  SELECT 'week', user_id, CAST(d AS DATE) FROM b, generate_series(DATE '2025-04-14', DATE '2025-04-16', INTERVAL 1 DAY) g(d) WHERE b.in_week
),
r AS (SELECT user_id, coalesce(amount, 0) AS amount, coalesce(txn_type, 'Expense') AS t, ts, CAST(ts AS DATE) AS day FROM ledger_entries),
p AS (
  SELECT 'all' AS period, * FROM r
  UNION ALL SELECT 'month', * FROM r WHERE ts >= TIMESTAMP '2025-04-01 00:00:00' AND ts < TIMESTAMP '2025-05-01 00:00:00'
  UNION ALL SELECT 'week', * FROM r WHERE weekofyear(ts) = 16
),
d AS (
  SELECT period, user_id, day,
         coalesce(sum(amount) FILTER (WHERE t = 'Income'), 0) AS income,
         coalesce(sum(amount) FILTER (WHERE t = 'Expense'), 0) AS expense
  FROM p WHERE day IS NOT NULL GROUP BY ALL
)
, f AS (SELECT s.period, s.user_id, s.day, coalesce(d.income, 0) AS income, coalesce(d.expense, 0) AS expense FROM spine s LEFT JOIN d USING (period, user_id, day))
SELECT period, user_id, day,
       CAST(round(income, 2) AS DECIMAL(38,2)) AS income,
       CAST(round(expense, 2) AS DECIMAL(38,2)) AS expense,
       CAST(round(income - expense, 2) AS DECIMAL(38,2)) AS net,
       CAST(round(sum(income - expense) OVER (PARTITION BY period, user_id ORDER BY day
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 2) AS DECIMAL(38,2)) AS cumulative
FROM f
