WITH c AS (SELECT coalesce(category, 'Uncategorized') AS category, count(*) AS entries FROM ledger_entries GROUP BY 1),
s AS (SELECT *, regexp_replace(regexp_replace(category, '^[\t\n\x0B\f\r\x{85}\pZ]+', ''), '[\t\n\x0B\f\r\x{85}\pZ]+$', '') AS stripped FROM c),
b AS (
  SELECT lower(stripped) AS folded, stripped, row_number() OVER (PARTITION BY lower(stripped) ORDER BY sum(entries) DESC, stripped) AS place
  FROM s GROUP BY stripped
)
SELECT s.category, s.entries, b.stripped AS canonical FROM s JOIN b ON lower(s.stripped) = b.folded AND b.place = 1
