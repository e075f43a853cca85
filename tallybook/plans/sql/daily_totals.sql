SELECT user_id, CAST(ts AS DATE) AS day,
       CAST(round(coalesce(sum(coalesce(amount, 0)) FILTER (WHERE coalesce(txn_type, 'Expense') = 'Income'), 0), 2) AS DECIMAL(38,2)) AS income,
       CAST(round(coalesce(sum(coalesce(amount, 0)) FILTER (WHERE coalesce(txn_type, 'Expense') = 'Expense'), 0), 2) AS DECIMAL(38,2)) AS expense
FROM ledger_entries
WHERE ts IS NOT NULL AND coalesce(txn_type, 'Expense') IN ('Income', 'Expense')
GROUP BY ALL
