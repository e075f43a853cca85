WITH s AS (
  SELECT user_id,
         coalesce(sum(coalesce(amount, 0)) FILTER (WHERE coalesce(txn_type, 'Expense') = 'Income'), 0) AS income,
         coalesce(sum(coalesce(amount, 0)) FILTER (WHERE coalesce(txn_type, 'Expense') = 'Expense'), 0) AS expense
  FROM ledger_entries GROUP BY user_id
)
SELECT user_id,
       CAST(round(income, 2) AS DECIMAL(38,2)) AS income,
       CAST(round(expense, 2) AS DECIMAL(38,2)) AS expense,
       CAST(round(income - expense, 2) AS DECIMAL(38,2)) AS net,
       CASE WHEN income - expense > 0 THEN 'surplus' ELSE 'deficit' END AS status
FROM s
