WITH r AS (
  SELECT entry_id, user_id, coalesce(txn_type, 'Expense') AS t, coalesce(category, 'Uncategorized') AS category,
         lower(regexp_replace(regexp_replace(coalesce(description, ''), '^[\t\n\x0B\f\r\x{85}\pZ]+', ''), '[\t\n\x0B\f\r\x{85}\pZ]+$', '')) AS topic
  FROM ledger_entries
),
k AS (SELECT * FROM r WHERE topic NOT IN ('', 'n/a') AND category <> 'Uncategorized' AND regexp_matches(category, '[^\t\n\x0B\f\r\x{85}\pZ]')),
own AS (
  SELECT t, topic, user_id, category, count(*) AS n, row_number() OVER (PARTITION BY t, topic, user_id ORDER BY count(*) DESC, category) AS place
  FROM k GROUP BY t, topic, user_id, category
),
every AS (
  SELECT t, topic, category, count(*) AS n, row_number() OVER (PARTITION BY t, topic ORDER BY count(*) DESC, category) AS place
  FROM k GROUP BY t, topic, category
)
SELECT r.entry_id, r.user_id, coalesce(o.category, e.category) AS category,
       CASE WHEN o.n IS NULL THEN 'all' ELSE 'own' END AS source, coalesce(o.n, e.n) AS support
FROM r
JOIN every e ON e.t = r.t AND e.topic = r.topic AND e.place = 1
LEFT JOIN own o ON o.t = r.t AND o.topic = r.topic AND o.user_id = r.user_id AND o.place = 1
WHERE r.category = 'Uncategorized'
