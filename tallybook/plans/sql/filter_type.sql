SELECT entry_id, user_id, txn_type FROM ledger_entries WHERE coalesce(txn_type, 'Expense') = 'Expense'
