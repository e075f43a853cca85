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
g AS (
  SELECT *, sum(amount) OVER w AS total, min(amount) OVER w AS low
  FROM c WINDOW w AS (PARTITION BY period, user_id, txn_type)
)
SELECT period, user_id, txn_type, category, CAST(round(amount, 2) AS DECIMAL(38,2)) AS amount,
       CASE WHEN total <> 0 AND low >= 0 THEN CAST(
         CAST((2000 * CAST(amount * 10000 AS HUGEINT) + CAST(total * 10000 AS HUGEINT))
              // (2 * CAST(total * 10000 AS HUGEINT)) AS DECIMAL(6,0)) / 10 AS DECIMAL(4,1)) END AS pct,
       CAST(row_number() OVER (PARTITION BY period, user_id, txn_type ORDER BY amount DESC, category) AS BIGINT) AS rank
FROM g
