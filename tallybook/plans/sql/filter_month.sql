SELECT entry_id, user_id, ts FROM ledger_entries
WHERE ts >= TIMESTAMP '2025-04-01 00:00:00' AND ts < TIMESTAMP '2025-05-01 00:00:00'
