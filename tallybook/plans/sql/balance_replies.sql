WITH m AS (
  SELECT seq, user_id, ts, lower(regexp_extract(text, '^!balance[\t\n\x0B\f\r\x{85}\pZ]+([^\t\n\x0B\f\r\x{85}\pZ]+)', 1)) AS word
  FROM chat_messages WHERE regexp_matches(text, '^!balance([\t\n\x0B\f\r\x{85}\pZ]|\z)')
),
a AS (SELECT seq, user_id, ts, CASE WHEN word IN ('month', 'week') THEN word ELSE 'all' END AS period FROM m),
e AS (SELECT user_id, ts, coalesce(amount, 0) AS amount, coalesce(txn_type, 'Expense') AS t FROM ledger_entries),
s AS (
  SELECT a.seq, a.user_id, a.period,
         coalesce(sum(e.amount) FILTER (WHERE e.t = 'Income'), 0) AS income,
         coalesce(sum(e.amount) FILTER (WHERE e.t = 'Expense'), 0) AS expense
  FROM a LEFT JOIN e ON e.user_id = a.user_id AND (a.period = 'all'
    OR (a.period = 'month' AND date_trunc('month', e.ts) = date_trunc('month', a.ts))
    OR (a.period = 'week' AND weekofyear(e.ts) = weekofyear(a.ts)))
  GROUP BY a.seq, a.user_id, a.period
)
SELECT seq, user_id, period,
       CASE WHEN (SELECT count(*) FROM ledger_entries) = 0 THEN 'No transactions found.'
            WHEN user_id NOT IN (SELECT user_id FROM ledger_entries) THEN 'You have no recorded transactions.'
            ELSE '**Balance Summary for ' || CASE period WHEN 'all' THEN 'all time' ELSE 'this ' || period END || ':**' || chr(10)
              || 'Total Income: $' || CAST(CAST(round(income, 2) AS DECIMAL(38,2)) AS VARCHAR) || chr(10)
              || 'Total Expenses: $' || CAST(CAST(round(expense, 2) AS DECIMAL(38,2)) AS VARCHAR) || chr(10)
              || '**Net Balance: $' || CAST(CAST(round(income - expense, 2) AS DECIMAL(38,2)) AS VARCHAR) || '**' END AS reply
FROM s
