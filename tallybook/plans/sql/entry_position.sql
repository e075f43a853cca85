SELECT entry_id, CAST(row_number() OVER (ORDER BY entry_id) AS BIGINT) AS position FROM ledger_entries
