SELECT entry_id, coalesce(user_id, '') AS user_id,
       coalesce(CASE WHEN amount IS NULL THEN NULL
                     WHEN regexp_replace(CAST(amount AS VARCHAR), '0+$', '') LIKE '%.'
                       THEN regexp_replace(CAST(amount AS VARCHAR), '0+$', '') || '0'
                     ELSE regexp_replace(CAST(amount AS VARCHAR), '0+$', '') END, '') AS amount_text,
       coalesce(description, '') AS description, coalesce(category, '') AS category,
       coalesce(txn_type, '') AS txn_type, coalesce(strftime(ts, '%Y-%m-%d %H:%M:%S'), '') AS date_text
FROM ledger_entries
