WITH last AS (
  SELECT entry_id, arg_max(category, seq) AS category FROM category_edits GROUP BY entry_id
)
SELECT l.entry_id, l.user_id, CASE WHEN last.entry_id IS NOT NULL THEN last.category ELSE l.category END AS category,
       last.entry_id IS NOT NULL AS edited
FROM ledger_entries l LEFT JOIN last USING (entry_id)
