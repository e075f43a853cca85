WITH r AS (SELECT entry_id, coalesce(amount, 0) AS a, coalesce(txn_type, 'Expense') AS t FROM ledger_entries)
SELECT entry_id,
       CAST(CASE t WHEN 'Income' THEN a WHEN 'Expense' THEN -a END AS DECIMAL(18,4)) AS signed_amount,
       CAST(abs(a) AS DECIMAL(18,4)) AS magnitude,
       CAST(CAST(round(a, 2) AS DECIMAL(38,2)) AS VARCHAR) AS text2,
       CAST(CAST(round(a, 0) AS DECIMAL(38,0)) AS VARCHAR) AS text0
FROM r
