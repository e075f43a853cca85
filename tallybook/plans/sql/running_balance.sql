WITH d AS (
  SELECT user_id, CAST(ts AS DATE) AS day,
         coalesce(sum(coalesce(amount, 0)) FILTER (WHERE coalesce(txn_type, 'Expense') = 'Income'), 0)
         - coalesce(sum(coalesce(amount, 0)) FILTER (WHERE coalesce(txn_type, 'Expense') = 'Expense'), 0) AS net
  FROM ledger_entries
  WHERE ts IS NOT NULL AND coalesce(txn_type, 'Expense') IN ('Income', 'Expense')
  GROUP BY ALL
)
SELECT user_id, day, CAST(round(net, 2) AS DECIMAL(38,2)) AS net,
       CAST(round(sum(net) OVER (PARTITION BY user_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 2) AS DECIMAL(38,2)) AS cumulative
FROM d
