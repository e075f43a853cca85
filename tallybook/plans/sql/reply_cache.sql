WITH r AS (SELECT user_id, coalesce(amount, 0) AS amount, coalesce(txn_type, 'Expense') AS t, ts FROM ledger_entries),
p AS (
  SELECT 'all' AS period, * FROM r
  UNION ALL SELECT 'month', * FROM r WHERE ts >= TIMESTAMP '2025-04-01 00:00:00' AND ts < TIMESTAMP '2025-05-01 00:00:00'
  UNION ALL SELECT 'week', * FROM r WHERE weekofyear(ts) = 16
),
k AS (SELECT * FROM (VALUES ('all', 'all time', 'All Time'), ('month', 'this month', 'This Month'), ('week', 'this week', 'This Week')) v(period, words, title)),
o AS (SELECT * FROM (VALUES ('Expense', 'expenses'), ('Income', 'income'), ('All', 'transactions')) v(option, noun)),
c AS (
  SELECT * FROM (VALUES ('expense_by_category', 'Expense By Category'), ('income_by_category', 'Income By Category'),
                        ('income_vs_expense', 'Income Vs Expense'), ('balance_over_time', 'Balance Over Time')) v(option, title)
),
u AS (SELECT DISTINCT user_id FROM ledger_entries),
s AS (
  SELECT u.user_id, k.period, k.words, k.title, o.option, o.noun, round(sum(p.amount), 2) AS total
  FROM u CROSS JOIN k CROSS JOIN o
  LEFT JOIN p ON p.user_id = u.user_id AND p.period = k.period AND (o.option = 'All' OR p.t = o.option)
  GROUP BY ALL
)
SELECT user_id, period, 'total' AS command, option,
       CASE WHEN total IS NULL THEN 'No ' || noun || ' found for ' || words || '.'
            ELSE 'Total ' || noun || ' for ' || words || ': $' || CAST(CAST(total AS DECIMAL(38,2)) AS VARCHAR) END AS reply
FROM s
UNION ALL
SELECT s.user_id, s.period, 'chart', c.option,
       CASE WHEN s.total IS NULL THEN 'No data available for ' || s.words || '.'
            ELSE '**' || c.title || ' for ' || s.title || '**' END
FROM s CROSS JOIN c WHERE s.option = 'All'
