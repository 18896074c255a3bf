-- Curated ticks of the BTC, ETH and XRP landing folders.
WITH objects AS (
  SELECT object_key, body, size_bytes,
         substr(split_part(object_key, '/', 1), 10) AS currency, substr(split_part(object_key, '/', 2), 6) AS year,
         substr(split_part(object_key, '/', 3), 7) AS month, substr(split_part(object_key, '/', 4), 5) AS day
  FROM landed_objects
  WHERE substr(split_part(object_key, '/', 1), 10) IN ('BTC', 'ETH', 'XRP') AND regexp_full_match(object_key, 'currency=[^/]*/year=[0-9]{4}/month=[0-9]{2}/day=[0-9]{2}/[^/]+')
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
), routed AS (
  SELECT *, timestamp_utc AS ts_text, base AS base_text, amount AS amount_text, payload_currency AS currency_text,
         base_is_string AND (regexp_full_match(coalesce(timestamp_utc, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}T(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]Z') AND try_cast(substr(timestamp_utc, 1, 10) AS DATE) IS NOT NULL) AS ok
  FROM fields
)
SELECT CASE WHEN trim(amount_text, ' ' || chr(9) || chr(13) || chr(10)) = 'NaN' THEN 'NaN'::FLOAT WHEN regexp_full_match(trim(amount_text, ' ' || chr(9) || chr(13) || chr(10)), '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?') THEN try_cast(trim(amount_text, ' ' || chr(9) || chr(13) || chr(10)) AS FLOAT) END AS amount, currency_text AS currency,
       CAST(substr(ts_text, 1, 10) AS DATE) AS date, CASE WHEN (regexp_full_match(coalesce(ts_text, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}T(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]Z') AND try_cast(substr(ts_text, 1, 10) AS DATE) IS NOT NULL) THEN strptime(ts_text, '%Y-%m-%dT%H:%M:%SZ') END AS datetime, base_text AS base,
       CAST(substr(ts_text, 1, 4) AS INTEGER) AS year, CAST(substr(ts_text, 6, 2) AS INTEGER) AS month,
       CAST(substr(ts_text, 9, 2) AS INTEGER) AS day, CAST(substr(ts_text, 12, 2) AS INTEGER) AS hour
FROM routed WHERE ok AND currency IN ('BTC', 'ETH', 'XRP')
