WITH u AS (SELECT DISTINCT user_id FROM chat_messages),
r AS (SELECT user_id, coalesce(txn_type, 'Expense') AS t, ts FROM ledger_entries),
p AS (
  SELECT 'all' AS period, * FROM r
  UNION ALL SELECT 'month', * FROM r WHERE ts >= TIMESTAMP '2025-04-01 00:00:00' AND ts < TIMESTAMP '2025-05-01 00:00:00'
  UNION ALL SELECT 'week', * FROM r WHERE weekofyear(ts) = 16
),
k AS (
  SELECT * FROM (VALUES ('all'), ('month'), ('week')) a(period)
  CROSS JOIN (VALUES ('Expense'), ('Income'), ('All')) b(txn_option)
),
c AS (
  SELECT u.user_id, k.period, k.txn_option,
         (SELECT count(*) FROM p WHERE p.user_id = u.user_id AND p.period = k.period
            AND (k.txn_option = 'All' OR p.t = k.txn_option)) AS entries,
         (SELECT count(*) FROM p WHERE p.user_id = u.user_id AND p.period = k.period) AS in_period,
         (SELECT count(*) FROM r WHERE r.user_id = u.user_id) AS own,
         (SELECT count(*) FROM ledger_entries) AS everything
  FROM u CROSS JOIN k
)
SELECT user_id, period, txn_option, CAST(entries AS BIGINT) AS entries,
       CASE WHEN everything = 0 THEN 'no_entries' WHEN own = 0 THEN 'no_user_entries'
            WHEN in_period = 0 THEN 'no_period_entries' WHEN entries = 0 THEN 'no_type_entries' ELSE 'ok' END AS reason
FROM c
