SELECT user_id, CAST(min(ts) AS DATE) AS first_day, CAST(max(ts) AS DATE) AS last_day
FROM ledger_entries WHERE ts IS NOT NULL GROUP BY user_id
