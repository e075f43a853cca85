WITH c AS (
  SELECT coalesce(category, 'Uncategorized') AS category FROM ledger_entries
  UNION
  SELECT * FROM (VALUES ('Food'), ('Transportation'), ('Utilities'), ('Entertainment'),
                        ('Shopping'), ('Salary'), ('Gifts'), ('Other')) v(category)
)
SELECT category, CAST(row_number() OVER (ORDER BY category COLLATE "binary") AS BIGINT) AS rank FROM c
