SELECT export_file, line_no, cell_date AS date_text, CASE WHEN regexp_full_match(regexp_replace(regexp_replace(cell_date, '^[\t\n\x0B\f\r\x{85}\pZ]+', ''), '[\t\n\x0B\f\r\x{85}\pZ]+$', ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN TRY_CAST(replace(regexp_replace(regexp_replace(cell_date, '^[\t\n\x0B\f\r\x{85}\pZ]+', ''), '[\t\n\x0B\f\r\x{85}\pZ]+$', ''), 'T', ' ') AS TIMESTAMP) END AS ts FROM sheet_rows
