SELECT entry_id, user_id, amount, description, category, txn_type, ts
FROM ledger_entries WHERE user_id = 'saltmarsh_otter'
