SELECT entry_id, user_id, ts FROM ledger_entries WHERE weekofyear(ts) = 16
