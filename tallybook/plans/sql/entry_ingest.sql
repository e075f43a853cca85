WITH r AS (
  SELECT DISTINCT seq, user_id, command, amount, description, category, ts
  FROM entry_requests WHERE amount IS NOT NULL AND command IN ('/expense', '!expense', '/income', '!income')
),
k AS (
  SELECT (SELECT coalesce(max(entry_id), 0) FROM ledger_entries) + row_number() OVER (ORDER BY seq) AS entry_id, *
  FROM r
)
SELECT CAST(entry_id AS BIGINT) AS entry_id, seq, user_id, amount,
       CASE WHEN command IN ('/expense', '/income') AND regexp_full_match(coalesce(description, ''), '[\t\n\x0B\f\r\x{85}\pZ]*') THEN 'N/A' ELSE description END AS description,
       CASE command WHEN '/expense' THEN coalesce(category, 'Uncategorized') WHEN '/income' THEN coalesce(category, 'Salary') ELSE 'Uncategorized' END AS category,
       CASE WHEN command IN ('/expense', '!expense') THEN 'Expense' ELSE 'Income' END AS txn_type,
       ts
FROM k
