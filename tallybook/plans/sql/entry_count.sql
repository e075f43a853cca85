SELECT CAST(count(*) AS BIGINT) AS entries, max(entry_id) AS max_entry_id,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM ledger_entries
