SELECT user_id, coalesce(txn_type, 'Expense') AS txn_type, coalesce(category, 'Uncategorized') AS category,
       CAST(round(sum(coalesce(amount, 0)), 2) AS DECIMAL(38,2)) AS amount,
       CAST(count(*) AS BIGINT) AS entries
FROM ledger_entries GROUP BY ALL
