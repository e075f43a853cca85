SELECT DISTINCT seq, user_id, amount,
       CASE WHEN command = '/income' AND regexp_full_match(coalesce(description, ''), '[\t\n\x0B\f\r\x{85}\pZ]*') THEN 'N/A' ELSE description END AS description,
       CASE WHEN command = '/income' THEN coalesce(category, 'Salary') ELSE 'Uncategorized' END AS category,
       'Income' AS txn_type, ts
FROM entry_requests WHERE command IN ('/income', '!income') AND amount IS NOT NULL
