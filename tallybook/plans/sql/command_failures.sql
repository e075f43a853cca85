WITH m AS (
  SELECT seq, user_id, ts, text, regexp_extract(text, '^[\t\n\x0B\f\r\x{85}\pZ]*!([^\t\n\x0B\f\r\x{85}\pZ]*)', 1) AS name,
         regexp_extract(text, '^![^\t\n\x0B\f\r\x{85}\pZ]+[\t\n\x0B\f\r\x{85}\pZ]+([^\t\n\x0B\f\r\x{85}\pZ]+)', 1) AS number
  FROM chat_messages WHERE regexp_matches(text, '^[\t\n\x0B\f\r\x{85}\pZ]*!')
),
f AS (
  SELECT seq, user_id, ts, text, name,
         CASE WHEN regexp_matches(text, '^[\t\n\x0B\f\r\x{85}\pZ]') THEN 'leading_space'
              WHEN name IN ('balance', 'help') THEN NULL
              WHEN name NOT IN ('expense', 'income', 'category') THEN 'unknown_command'
              WHEN NOT regexp_matches(text, '^![^\t\n\x0B\f\r\x{85}\pZ]+[\t\n\x0B\f\r\x{85}\pZ]+[^\t\n\x0B\f\r\x{85}\pZ]+[\t\n\x0B\f\r\x{85}\pZ]+[^\t\n\x0B\f\r\x{85}\pZ]') THEN 'missing_argument'
              WHEN name = 'category' AND (NOT regexp_full_match(number, '[+-]?[0-9]+') OR TRY_CAST(number AS BIGINT) IS NULL) THEN 'bad_number'
              WHEN name <> 'category' AND (NOT regexp_full_match(number, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                OR TRY_CAST(number AS DECIMAL(18,4)) IS NULL) THEN 'bad_number'
              WHEN name = 'category' AND regexp_matches(text, '^![^\t\n\x0B\f\r\x{85}\pZ]+[\t\n\x0B\f\r\x{85}\pZ]+[^\t\n\x0B\f\r\x{85}\pZ]+[\t\n\x0B\f\r\x{85}\pZ]+"[^"]*$') THEN 'open_quote' END AS reason
  FROM m
)
SELECT * FROM f WHERE reason IS NOT NULL
