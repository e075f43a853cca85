WITH s AS (
  SELECT user_id, CAST(date_trunc('month', ts) AS DATE) AS month,
         coalesce(sum(coalesce(amount, 0)) FILTER (WHERE coalesce(txn_type, 'Expense') = 'Income'), 0) AS income,
         coalesce(sum(coalesce(amount, 0)) FILTER (WHERE coalesce(txn_type, 'Expense') = 'Expense'), 0) AS expense
  FROM ledger_entries WHERE ts IS NOT NULL GROUP BY ALL
)
SELECT user_id, month, CAST(round(income, 2) AS DECIMAL(38,2)) AS income,
       CAST(round(expense, 2) AS DECIMAL(38,2)) AS expense,
       CAST(round(income - expense, 2) AS DECIMAL(38,2)) AS net,
       CASE WHEN income - expense > 0 THEN 'surplus' WHEN income - expense < 0 THEN 'deficit' ELSE 'balanced' END AS status
FROM s
