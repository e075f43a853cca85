WITH r AS (
  SELECT DISTINCT seq, user_id, command, amount, ts FROM entry_requests
  WHERE amount IS NOT NULL AND command IN ('/expense', '!expense', '/income', '!income')
)
SELECT user_id, CAST(ts AS DATE) AS day,
       CAST(round(coalesce(sum(amount) FILTER (WHERE command IN ('/income', '!income')), 0), 2) AS DECIMAL(38,2)) AS income,
       CAST(round(coalesce(sum(amount) FILTER (WHERE command IN ('/expense', '!expense')), 0), 2) AS DECIMAL(38,2)) AS expense
FROM r GROUP BY ALL
