WITH f AS (
  SELECT coalesce(category, 'Uncategorized') AS category, min(entry_id) AS first_entry_id
  FROM ledger_entries GROUP BY 1
)
SELECT category, first_entry_id, CAST(row_number() OVER (ORDER BY first_entry_id) AS BIGINT) AS seen_rank FROM f
