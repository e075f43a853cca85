WITH s AS (
  SELECT user_id, coalesce(txn_type, 'Expense') AS txn_type, coalesce(category, 'Uncategorized') AS category,
         sum(coalesce(amount, 0)) AS amount
  FROM ledger_entries GROUP BY ALL
)
SELECT user_id, txn_type, category, CAST(round(amount, 2) AS DECIMAL(38,2)) AS amount,
       CAST(row_number() OVER (PARTITION BY user_id, txn_type ORDER BY amount DESC, category) AS BIGINT) AS rank
FROM s
