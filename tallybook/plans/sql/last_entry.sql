SELECT user_id, max(entry_id) AS entry_id, CAST(count(*) AS BIGINT) AS entries FROM ledger_entries GROUP BY user_id
