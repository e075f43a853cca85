SELECT DISTINCT seq, command,
       CASE WHEN command IN ('/expense', '/income') AND regexp_full_match(coalesce(description, ''), '[\t\n\x0B\f\r\x{85}\pZ]*') THEN 'N/A' ELSE description END AS description
FROM entry_requests
