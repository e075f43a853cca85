WITH p AS (SELECT *, CASE WHEN regexp_full_match(regexp_replace(regexp_replace(cell_amount, '^[\t\n\x0B\f\r\x{85}\pZ]+', ''), '[\t\n\x0B\f\r\x{85}\pZ]+$', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(regexp_replace(cell_amount, '^[\t\n\x0B\f\r\x{85}\pZ]+', ''), '[\t\n\x0B\f\r\x{85}\pZ]+$', '') AS DECIMAL(18,4)) END AS pa, CASE WHEN regexp_full_match(regexp_replace(regexp_replace(cell_date, '^[\t\n\x0B\f\r\x{85}\pZ]+', ''), '[\t\n\x0B\f\r\x{85}\pZ]+$', ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN TRY_CAST(replace(regexp_replace(regexp_replace(cell_date, '^[\t\n\x0B\f\r\x{85}\pZ]+', ''), '[\t\n\x0B\f\r\x{85}\pZ]+$', ''), 'T', ' ') AS TIMESTAMP) END AS pd FROM sheet_rows),
f AS (
  SELECT export_file, min(line_no) AS first_line, count(*) AS lines FROM p GROUP BY export_file
),
h AS (
  SELECT f.export_file, f.first_line, f.lines,
         CASE WHEN p.cell_user IS NOT DISTINCT FROM 'User' AND p.cell_amount IS NOT DISTINCT FROM 'Amount'
                   AND p.cell_description IS NOT DISTINCT FROM 'Description' AND p.cell_category IS NOT DISTINCT FROM 'Category'
                   AND p.cell_type IS NOT DISTINCT FROM 'Type' AND p.cell_date IS NOT DISTINCT FROM 'Date' THEN 'ok'
              WHEN p.pa IS NOT NULL OR p.pd IS NOT NULL THEN 'missing' ELSE 'replaced' END AS status
  FROM f JOIN p ON p.export_file = f.export_file AND p.line_no = f.first_line
),
e AS (
  SELECT p.* FROM p JOIN h USING (export_file)
  WHERE NOT (p.line_no = h.first_line AND h.status <> 'missing')
)
SELECT export_file, status, CAST(lines - CASE WHEN status = 'missing' THEN 0 ELSE 1 END AS BIGINT) AS entry_lines FROM h
