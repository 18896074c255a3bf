-- Alert subject and message for landing records above 27500 that have a base.
WITH objects AS (
  SELECT object_key, body, size_bytes,
         substr(split_part(object_key, '/', 1), 10) AS currency, substr(split_part(object_key, '/', 2), 6) AS year,
         substr(split_part(object_key, '/', 3), 7) AS month, substr(split_part(object_key, '/', 4), 5) AS day
  FROM landed_objects
  WHERE regexp_full_match(object_key, 'currency=[^/]*/year=[^/]*/month=[^/]*/day=[^/]*/[^/]+')
), split AS (
  SELECT *, CASE WHEN regexp_full_match(body, '[ \t\r\n]*(?:\{[ \t\r\n]*(?:"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*"[ \t\r\n]*:[ \t\r\n]*(?:"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*"|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null)[ \t\r\n]*(?:,[ \t\r\n]*"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*"[ \t\r\n]*:[ \t\r\n]*(?:"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*"|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null)[ \t\r\n]*)*)?\}[ \t\r\n]*)+') THEN regexp_extract_all(body, '\{[ \t\r\n]*(?:"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*"[ \t\r\n]*:[ \t\r\n]*(?:"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*"|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null)[ \t\r\n]*(?:,[ \t\r\n]*"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*"[ \t\r\n]*:[ \t\r\n]*(?:"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*"|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null)[ \t\r\n]*)*)?\}') END AS recs FROM objects
), records AS (
  SELECT object_key, currency, year, month, day,
         unnest(recs) AS record, CAST(generate_subscripts(recs, 1) - 1 AS INTEGER) AS record_index
  FROM split WHERE recs IS NOT NULL
), fields AS (
  SELECT *, CASE WHEN regexp_extract(record, '[{,][ \t\r\n]*"amount"[ \t\r\n]*:[ \t\r\n]*((?:"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*"|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null))', 1) = '' OR regexp_extract(record, '[{,][ \t\r\n]*"amount"[ \t\r\n]*:[ \t\r\n]*((?:"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*"|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null))', 1) = 'null' THEN NULL WHEN starts_with(regexp_extract(record, '[{,][ \t\r\n]*"amount"[ \t\r\n]*:[ \t\r\n]*((?:"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*"|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null))', 1), '"') THEN json_extract_string(regexp_extract(record, '[{,][ \t\r\n]*"amount"[ \t\r\n]*:[ \t\r\n]*((?:"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*"|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null))', 1), '$') ELSE regexp_extract(record, '[{,][ \t\r\n]*"amount"[ \t\r\n]*:[ \t\r\n]*((?:"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*"|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null))', 1) END AS amount, CASE WHEN regexp_extract(record, '[{,][ \t\r\n]*"base"[ \t\r\n]*:[ \t\r\n]*((?:"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*"|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null))', 1) = '' OR regexp_extract(record, '[{,][ \t\r\n]*"base"[ \t\r\n]*:[ \t\r\n]*((?:"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*"|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null))', 1) = 'null' THEN NULL WHEN starts_with(regexp_extract(record, '[{,][ \t\r\n]*"base"[ \t\r\n]*:[ \t\r\n]*((?:"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*"|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null))', 1), '"') THEN json_extract_string(regexp_extract(record, '[{,][ \t\r\n]*"base"[ \t\r\n]*:[ \t\r\n]*((?:"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*"|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null))', 1), '$') ELSE regexp_extract(record, '[{,][ \t\r\n]*"base"[ \t\r\n]*:[ \t\r\n]*((?:"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*"|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null))', 1) END AS base, CASE WHEN regexp_extract(record, '[{,][ \t\r\n]*"currency"[ \t\r\n]*:[ \t\r\n]*((?:"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*"|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null))', 1) = '' OR regexp_extract(record, '[{,][ \t\r\n]*"currency"[ \t\r\n]*:[ \t\r\n]*((?:"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*"|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null))', 1) = 'null' THEN NULL WHEN starts_with(regexp_extract(record, '[{,][ \t\r\n]*"currency"[ \t\r\n]*:[ \t\r\n]*((?:"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*"|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null))', 1), '"') THEN json_extract_string(regexp_extract(record, '[{,][ \t\r\n]*"currency"[ \t\r\n]*:[ \t\r\n]*((?:"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*"|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null))', 1), '$') ELSE regexp_extract(record, '[{,][ \t\r\n]*"currency"[ \t\r\n]*:[ \t\r\n]*((?:"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*"|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null))', 1) END AS payload_currency,
         CASE WHEN regexp_extract(record, '[{,][ \t\r\n]*"timestamp_utc"[ \t\r\n]*:[ \t\r\n]*((?:"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*"|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null))', 1) = '' OR regexp_extract(record, '[{,][ \t\r\n]*"timestamp_utc"[ \t\r\n]*:[ \t\r\n]*((?:"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*"|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null))', 1) = 'null' THEN NULL WHEN starts_with(regexp_extract(record, '[{,][ \t\r\n]*"timestamp_utc"[ \t\r\n]*:[ \t\r\n]*((?:"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*"|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null))', 1), '"') THEN json_extract_string(regexp_extract(record, '[{,][ \t\r\n]*"timestamp_utc"[ \t\r\n]*:[ \t\r\n]*((?:"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*"|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null))', 1), '$') ELSE regexp_extract(record, '[{,][ \t\r\n]*"timestamp_utc"[ \t\r\n]*:[ \t\r\n]*((?:"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*"|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null))', 1) END AS timestamp_utc, starts_with(regexp_extract(record, '[{,][ \t\r\n]*"base"[ \t\r\n]*:[ \t\r\n]*((?:"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*"|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null))', 1), '"') AS base_is_string
  FROM records
), priced AS (SELECT *, CASE WHEN trim(amount, ' ' || chr(9) || chr(13) || chr(10)) = 'NaN' THEN 'NaN'::DOUBLE WHEN regexp_full_match(trim(amount, ' ' || chr(9) || chr(13) || chr(10)), '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?') THEN try_cast(trim(amount, ' ' || chr(9) || chr(13) || chr(10)) AS DOUBLE) END AS price FROM fields)
SELECT object_key, record_index, base || ' price update' AS subject,
       base || ' value surpassed threshold, now trading at ' || CAST(price AS VARCHAR) || ' USD' AS message
FROM priced WHERE price > 27500 AND NOT isnan(price) AND base IS NOT NULL
