SELECT DISTINCT seq, user_id, amount,
       CASE WHEN command = '/expense' AND regexp_full_match(coalesce(description, ''), '[\t\n\x0B\f\r\x{85}\pZ]*') THEN 'N/A' ELSE description END AS description,
       CASE WHEN command = '/expense' THEN coalesce(category, 'Uncategorized') ELSE 'Uncategorized' END AS category,
       'Expense' AS txn_type, ts
FROM entry_requests WHERE command IN ('/expense', '!expense') AND amount IS NOT NULL
