WITH r AS (
  SELECT user_id, entry_id, coalesce(amount, 0) AS amount, description,
         coalesce(category, 'Uncategorized') AS category, coalesce(txn_type, 'Expense') AS txn_type, ts,
         row_number() OVER (PARTITION BY user_id ORDER BY ts DESC NULLS LAST, entry_id DESC) AS rank
  FROM ledger_entries
)
SELECT user_id, CAST(rank AS BIGINT) AS rank, entry_id, amount, description, category, txn_type, ts
FROM r WHERE rank <= 5
