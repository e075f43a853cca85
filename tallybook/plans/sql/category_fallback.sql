SELECT DISTINCT coalesce(category, 'Uncategorized') AS category FROM ledger_entries
UNION ALL
SELECT * FROM (VALUES ('Food'), ('Transportation'), ('Utilities'), ('Entertainment'),
                      ('Shopping'), ('Salary'), ('Gifts'), ('Other')) v(category)
WHERE NOT EXISTS (SELECT 1 FROM ledger_entries)
