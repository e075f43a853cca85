WITH r AS (
  SELECT DISTINCT seq, user_id, command, amount, category FROM entry_requests
  WHERE amount IS NOT NULL AND command IN ('/expense', '!expense', '/income', '!income')
)
SELECT user_id, CASE WHEN command IN ('/expense', '!expense') THEN 'Expense' ELSE 'Income' END AS txn_type,
       CASE command WHEN '/expense' THEN coalesce(category, 'Uncategorized') WHEN '/income' THEN coalesce(category, 'Salary') ELSE 'Uncategorized' END AS category,
       CAST(round(sum(amount), 2) AS DECIMAL(38,2)) AS amount, CAST(count(*) AS BIGINT) AS entries
FROM r GROUP BY ALL
