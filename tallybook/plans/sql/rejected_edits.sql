SELECT seq, user_id, entry_id, category,
       CASE WHEN (SELECT count(*) FROM ledger_entries) = 0 THEN 'empty_ledger'
            WHEN entry_id < 1 OR entry_id > (SELECT max(entry_id) FROM ledger_entries) THEN 'out_of_range'
            ELSE 'not_found' END AS reason
FROM category_edits WHERE entry_id NOT IN (SELECT entry_id FROM ledger_entries)
