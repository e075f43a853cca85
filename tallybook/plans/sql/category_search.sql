WITH c AS (
  SELECT coalesce(category, 'Uncategorized') AS category FROM ledger_entries
  UNION
  SELECT * FROM (VALUES ('Food'), ('Transportation'), ('Utilities'), ('Entertainment'),
                        ('Shopping'), ('Salary'), ('Gifts'), ('Other')) v(category)
),
k AS (SELECT category, row_number() OVER (ORDER BY category COLLATE "binary") AS pos FROM c),
t AS (SELECT DISTINCT term FROM search_terms),
m AS (
  SELECT t.term, k.category, row_number() OVER (PARTITION BY t.term ORDER BY k.pos) AS rank
  FROM t JOIN k ON contains(lower(k.category), lower(t.term))
)
SELECT term, CAST(rank AS BIGINT) AS rank, category FROM m WHERE rank <= 25
