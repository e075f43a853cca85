SELECT entry_id, 'all time' AS period, user_id FROM ledger_entries
UNION ALL
SELECT entry_id, 'this month', user_id FROM ledger_entries
WHERE ts >= TIMESTAMP '2025-04-01 00:00:00' AND ts < TIMESTAMP '2025-05-01 00:00:00'
UNION ALL
SELECT entry_id, 'this week', user_id FROM ledger_entries WHERE weekofyear(ts) = 16
