WITH b AS (
  SELECT user_id, CAST(min(ts) AS DATE) AS lo, CAST(max(ts) AS DATE) AS hi,
         bool_or(ts >= TIMESTAMP '2025-04-01 00:00:00' AND ts < TIMESTAMP '2025-05-01 00:00:00') AS in_month,
         bool_or(weekofyear(ts) = 16) AS in_week
  FROM ledger_entries GROUP BY user_id
)
SELECT 'all' AS period, user_id, CAST(d AS DATE) AS day
FROM b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) g(d) WHERE b.lo IS NOT NULL
UNION ALL
SELECT 'month', user_id, CAST(d AS DATE) FROM b, generate_series(DATE '2025-04-01', DATE '2025-04-30', INTERVAL 1 DAY) g(d) WHERE b.in_month
UNION ALL
SELECT 'week', user_id, CAST(d AS DATE) FROM b, generate_series(DATE '2025-04-14', DATE '2025-04-16', INTERVAL 1 DAY) g(d) WHERE b.in_week
