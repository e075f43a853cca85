WITH r AS (
  SELECT entry_id, user_id, ts,
         CASE coalesce(txn_type, 'Expense') WHEN 'Income' THEN coalesce(amount, 0)
              WHEN 'Expense' THEN -coalesce(amount, 0) ELSE 0 END AS signed
  FROM ledger_entries
),
s AS (
  SELECT user_id, count(*) AS entries, max(entry_id) AS last_entry_id,
         CAST(min(ts) AS DATE) AS first_day, CAST(max(ts) AS DATE) AS last_day,
         sum(signed) AS net_all,
         coalesce(sum(signed) FILTER (WHERE ts >= TIMESTAMP '2025-04-01 00:00:00' AND ts < TIMESTAMP '2025-05-01 00:00:00'), 0) AS net_month,
         coalesce(sum(signed) FILTER (WHERE weekofyear(ts) = 16), 0) AS net_week
  FROM r GROUP BY user_id
)
SELECT user_id, CAST(entries AS BIGINT) AS entries, last_entry_id, first_day, last_day,
       CAST(round(net_all, 2) AS DECIMAL(38,2)) AS net_all,
       CAST(round(net_month, 2) AS DECIMAL(38,2)) AS net_month,
       CAST(round(net_week, 2) AS DECIMAL(38,2)) AS net_week,
       CASE WHEN net_all > 0 THEN 'surplus' WHEN net_all < 0 THEN 'deficit' ELSE 'balanced' END AS status_all
FROM s
