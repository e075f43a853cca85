WITH e AS (
  SELECT seq, user_id, ts, regexp_extract(text, '(?s)^!(expense|income)[\t\n\x0B\f\r\x{85}\pZ]+([^\t\n\x0B\f\r\x{85}\pZ]+)(.*)$', 1) AS kind, CASE WHEN regexp_full_match(regexp_extract(text, '(?s)^!(expense|income)[\t\n\x0B\f\r\x{85}\pZ]+([^\t\n\x0B\f\r\x{85}\pZ]+)(.*)$', 2), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_extract(text, '(?s)^!(expense|income)[\t\n\x0B\f\r\x{85}\pZ]+([^\t\n\x0B\f\r\x{85}\pZ]+)(.*)$', 2) AS DECIMAL(18,4)) END AS amount,
         regexp_replace(regexp_replace(regexp_extract(text, '(?s)^!(expense|income)[\t\n\x0B\f\r\x{85}\pZ]+([^\t\n\x0B\f\r\x{85}\pZ]+)(.*)$', 3), '^[\t\n\x0B\f\r\x{85}\pZ]+', ''), '[\t\n\x0B\f\r\x{85}\pZ]+$', '') AS description
  FROM chat_messages WHERE regexp_matches(text, '(?s)^!(expense|income)[\t\n\x0B\f\r\x{85}\pZ]+([^\t\n\x0B\f\r\x{85}\pZ]+)(.*)$')
),
c AS (
  SELECT seq, user_id, ts, TRY_CAST(regexp_extract(text, '(?s)^!category[\t\n\x0B\f\r\x{85}\pZ]+([+-]?[0-9]+)[\t\n\x0B\f\r\x{85}\pZ]+(?:"([^"]*)"|([^\t\n\x0B\f\r\x{85}\pZ"][^\t\n\x0B\f\r\x{85}\pZ]*))', 1) AS BIGINT) AS entry_id,
         CASE WHEN regexp_extract(text, '(?s)^!category[\t\n\x0B\f\r\x{85}\pZ]+([+-]?[0-9]+)[\t\n\x0B\f\r\x{85}\pZ]+(?:"([^"]*)"|([^\t\n\x0B\f\r\x{85}\pZ"][^\t\n\x0B\f\r\x{85}\pZ]*))', 3) <> '' THEN regexp_extract(text, '(?s)^!category[\t\n\x0B\f\r\x{85}\pZ]+([+-]?[0-9]+)[\t\n\x0B\f\r\x{85}\pZ]+(?:"([^"]*)"|([^\t\n\x0B\f\r\x{85}\pZ"][^\t\n\x0B\f\r\x{85}\pZ]*))', 3)
              ELSE regexp_extract(text, '(?s)^!category[\t\n\x0B\f\r\x{85}\pZ]+([+-]?[0-9]+)[\t\n\x0B\f\r\x{85}\pZ]+(?:"([^"]*)"|([^\t\n\x0B\f\r\x{85}\pZ"][^\t\n\x0B\f\r\x{85}\pZ]*))', 2) END AS category
  FROM chat_messages WHERE regexp_matches(text, '(?s)^!category[\t\n\x0B\f\r\x{85}\pZ]+([+-]?[0-9]+)[\t\n\x0B\f\r\x{85}\pZ]+(?:"([^"]*)"|([^\t\n\x0B\f\r\x{85}\pZ"][^\t\n\x0B\f\r\x{85}\pZ]*))')
),
changes AS (
  SELECT seq, user_id, 'append' AS op, CAST(NULL AS BIGINT) AS entry_id, amount, description,
         'Uncategorized' AS category, CASE kind WHEN 'expense' THEN 'Expense' ELSE 'Income' END AS txn_type, ts
  FROM e WHERE amount IS NOT NULL AND description <> ''
  UNION ALL
  SELECT seq, user_id, 'set_category', entry_id, CAST(NULL AS DECIMAL(18,4)), CAST(NULL AS VARCHAR), category,
         CAST(NULL AS VARCHAR), ts
  FROM c WHERE entry_id IS NOT NULL
)
SELECT * FROM changes
