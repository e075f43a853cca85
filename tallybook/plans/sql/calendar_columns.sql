SELECT entry_id,
       CAST(ts AS DATE) AS day,
       CAST(date_trunc('month', ts) AS DATE) AS month_start,
       last_day(CAST(ts AS DATE)) AS month_end,
       CAST(weekofyear(ts) AS INTEGER) AS iso_week,
       CAST(date_trunc('week', ts) AS DATE) AS week_start,
       strftime(ts, '%Y-%m-%d %H:%M:%S') AS ts_text,
       strftime(ts, '%Y-%m') AS month_text,
       strftime(ts, '%Y-%m-%d') AS day_text,
       strftime(ts, '%m/%d') AS short_text,
       strftime(ts, '%b %d, %Y at %I:%M %p') AS long_text
FROM ledger_entries
