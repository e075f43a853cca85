WITH r AS (
  SELECT entry_id, user_id, coalesce(amount, 0) AS a, coalesce(description, '') AS d,
         coalesce(category, 'Uncategorized') AS c, coalesce(txn_type, 'Expense') AS t, ts
  FROM ledger_entries
)
SELECT entry_id, user_id,
       (CASE WHEN t = 'Expense' THEN '💸' ELSE '💰' END) || ' $' || CAST(CAST(round(a, 2) AS DECIMAL(38,2)) AS VARCHAR)
       || ' - ' || d || ' (' || c || ') - ' || coalesce(strftime(ts, '%Y-%m-%d'), 'Unknown date') || ' [' || t || ']' AS line
FROM r
