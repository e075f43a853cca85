WITH r AS (
  SELECT user_id, coalesce(amount, 0) AS amount, coalesce(txn_type, 'Expense') AS t
  FROM ledger_entries
  WHERE ts >= TIMESTAMP '2025-04-14 00:00:00' AND ts < TIMESTAMP '2025-04-21 00:00:00'
),
o AS (
  SELECT 'All' AS txn_option, user_id, amount FROM r
  UNION ALL SELECT t, user_id, amount FROM r WHERE t IN ('Expense', 'Income')
)
SELECT txn_option, user_id, CAST(round(sum(amount), 2) AS DECIMAL(38,2)) AS total
FROM o GROUP BY txn_option, user_id
