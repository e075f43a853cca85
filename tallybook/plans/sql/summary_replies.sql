WITH r AS (
  SELECT user_id, coalesce(amount, 0) AS amount, coalesce(category, 'Uncategorized') AS category, coalesce(txn_type, 'Expense') AS t, ts
  FROM ledger_entries
),
p AS (
  SELECT 'all' AS period, * FROM r
  UNION ALL SELECT 'month', * FROM r WHERE ts >= TIMESTAMP '2025-04-01 00:00:00' AND ts < TIMESTAMP '2025-05-01 00:00:00'
  UNION ALL SELECT 'week', * FROM r WHERE weekofyear(ts) = 16
),
k AS (SELECT * FROM (VALUES ('all', 'all time'), ('month', 'this month'), ('week', 'this week')) v(period, words)),
c AS (SELECT user_id, period, t, category, sum(amount) AS amount FROM p GROUP BY ALL),
b AS (
  SELECT user_id, period, t, sum(amount) AS total,
         string_agg(category || ': $' || CAST(CAST(round(amount, 2) AS DECIMAL(38,2)) AS VARCHAR), chr(10) ORDER BY amount DESC, category) AS lines
  FROM c GROUP BY ALL
),
s AS (
  SELECT u.user_id, k.period, k.words, count(b.t) AS n,
         max(b.lines) FILTER (WHERE b.t = 'Income') AS income_lines, coalesce(max(b.total) FILTER (WHERE b.t = 'Income'), 0) AS income,
         max(b.lines) FILTER (WHERE b.t = 'Expense') AS expense_lines, coalesce(max(b.total) FILTER (WHERE b.t = 'Expense'), 0) AS expense
  FROM (SELECT DISTINCT user_id FROM ledger_entries) u CROSS JOIN k LEFT JOIN b ON b.user_id = u.user_id AND b.period = k.period
  GROUP BY ALL
)
SELECT user_id, period,
       CASE WHEN n = 0 THEN 'No transactions found for ' || words || '.' ELSE
         '**Financial Summary for ' || words || ':**' || chr(10) || chr(10)
         || CASE WHEN income_lines IS NULL THEN '**💰 Income:** None recorded'
                 ELSE '**💰 Income:**' || chr(10) || income_lines || chr(10)
                   || '**Total Income: $' || CAST(CAST(round(income, 2) AS DECIMAL(38,2)) AS VARCHAR) || '**' END || chr(10) || chr(10)
         || CASE WHEN expense_lines IS NULL THEN '**💸 Expenses:** None recorded'
                 ELSE '**💸 Expenses:**' || chr(10) || expense_lines || chr(10)
                   || '**Total Expenses: $' || CAST(CAST(round(expense, 2) AS DECIMAL(38,2)) AS VARCHAR) || '**' END || chr(10) || chr(10)
         || '**⚖️ Net Balance: $' || CAST(CAST(round(income - expense, 2) AS DECIMAL(38,2)) AS VARCHAR) || '** '
         || CASE WHEN income > expense THEN '✅' WHEN income < expense THEN '❌' ELSE '⚖️' END
       END AS reply
FROM s
