SELECT export_file, line_no, cell_amount AS amount_text, CASE WHEN regexp_full_match(regexp_replace(regexp_replace(cell_amount, '^[\t\n\x0B\f\r\x{85}\pZ]+', ''), '[\t\n\x0B\f\r\x{85}\pZ]+$', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(regexp_replace(cell_amount, '^[\t\n\x0B\f\r\x{85}\pZ]+', ''), '[\t\n\x0B\f\r\x{85}\pZ]+$', '') AS DECIMAL(18,4)) END AS amount FROM sheet_rows
