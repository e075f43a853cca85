SELECT entry_id, coalesce(amount, 0) AS amount, coalesce(category, 'Uncategorized') AS category,
       coalesce(txn_type, 'Expense') AS txn_type
FROM ledger_entries
