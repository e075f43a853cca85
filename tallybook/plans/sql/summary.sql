WITH r AS (
  SELECT user_id, coalesce(amount, 0) AS amount, coalesce(category, 'Uncategorized') AS category,
         coalesce(txn_type, 'Expense') AS t, ts
  FROM ledger_entries
),
p AS (
  SELECT 'all' AS period, * FROM r
  UNION ALL SELECT 'month', * FROM r WHERE ts >= TIMESTAMP '2025-04-01 00:00:00' AND ts < TIMESTAMP '2025-05-01 00:00:00'
  UNION ALL SELECT 'week', * FROM r WHERE weekofyear(ts) = 16
),
c AS (
  SELECT period, user_id, t AS txn_type, category, sum(amount) AS amount
  FROM p WHERE t IN ('Income', 'Expense') GROUP BY ALL
),
lines AS (
  SELECT period, user_id, 'category' AS level, txn_type, category, amount,
         CAST(row_number() OVER (PARTITION BY period, user_id, txn_type ORDER BY amount DESC, category) AS BIGINT) AS rank,
         CAST(NULL AS VARCHAR) AS status
  FROM c
),
subs AS (
  SELECT period, user_id, 'type' AS level, txn_type, CAST(NULL AS VARCHAR) AS category, sum(amount) AS amount,
         CAST(NULL AS BIGINT) AS rank, CAST(NULL AS VARCHAR) AS status
  FROM c GROUP BY ALL
),
nets AS (
  SELECT period, user_id, 'net' AS level, CAST(NULL AS VARCHAR) AS txn_type, CAST(NULL AS VARCHAR) AS category,
         coalesce(sum(amount) FILTER (WHERE t = 'Income'), 0) - coalesce(sum(amount) FILTER (WHERE t = 'Expense'), 0) AS amount,
         CAST(NULL AS BIGINT) AS rank
  FROM p GROUP BY period, user_id
)
SELECT period, user_id, level, txn_type, category, CAST(round(amount, 2) AS DECIMAL(38,2)) AS amount, rank, status
FROM (SELECT * FROM lines UNION ALL SELECT * FROM subs)
UNION ALL
SELECT period, user_id, level, txn_type, category, CAST(round(amount, 2) AS DECIMAL(38,2)), rank,
       CASE WHEN amount > 0 THEN 'surplus' WHEN amount < 0 THEN 'deficit' ELSE 'balanced' END
FROM nets
