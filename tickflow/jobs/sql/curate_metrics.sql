-- Row counts at each stage of curating the BTC, ETH and XRP folders.
WITH tagged AS (
  SELECT body, regexp_full_match(object_key, 'currency=[^/]*/year=[0-9]{4}/month=[0-9]{2}/day=[0-9]{2}/[^/]+') AND substr(split_part(object_key, '/', 1), 10) IN ('BTC', 'ETH', 'XRP') AS is_read
  FROM landed_objects
), split AS (
  SELECT is_read, CASE WHEN is_read THEN CASE WHEN regexp_full_match(body, '[ \t\r\n]*(?:\{[ \t\r\n]*(?:"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*"[ \t\r\n]*:[ \t\r\n]*(?:"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*"|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null)[ \t\r\n]*(?:,[ \t\r\n]*"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*"[ \t\r\n]*:[ \t\r\n]*(?:"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*"|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null)[ \t\r\n]*)*)?\}[ \t\r\n]*)+') THEN regexp_extract_all(body, '\{[ \t\r\n]*(?:"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*"[ \t\r\n]*:[ \t\r\n]*(?:"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*"|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null)[ \t\r\n]*(?:,[ \t\r\n]*"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*"[ \t\r\n]*:[ \t\r\n]*(?:"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*"|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null)[ \t\r\n]*)*)?\}') END END AS recs FROM tagged
), records AS (
  SELECT unnest(recs) AS record FROM split WHERE recs IS NOT NULL
), fields AS (
  SELECT starts_with(regexp_extract(record, '[{,][ \t\r\n]*"base"[ \t\r\n]*:[ \t\r\n]*((?:"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*"|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null))', 1), '"') AND (regexp_full_match(coalesce(CASE WHEN regexp_extract(record, '[{,][ \t\r\n]*"timestamp_utc"[ \t\r\n]*:[ \t\r\n]*((?:"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*"|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null))', 1) = '' OR regexp_extract(record, '[{,][ \t\r\n]*"timestamp_utc"[ \t\r\n]*:[ \t\r\n]*((?:"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*"|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null))', 1) = 'null' THEN NULL WHEN starts_with(regexp_extract(record, '[{,][ \t\r\n]*"timestamp_utc"[ \t\r\n]*:[ \t\r\n]*((?:"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*"|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null))', 1), '"') THEN json_extract_string(regexp_extract(record, '[{,][ \t\r\n]*"timestamp_utc"[ \t\r\n]*:[ \t\r\n]*((?:"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*"|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null))', 1), '$') ELSE regexp_extract(record, '[{,][ \t\r\n]*"timestamp_utc"[ \t\r\n]*:[ \t\r\n]*((?:"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*"|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null))', 1) END, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}T(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]Z') AND try_cast(substr(CASE WHEN regexp_extract(record, '[{,][ \t\r\n]*"timestamp_utc"[ \t\r\n]*:[ \t\r\n]*((?:"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*"|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null))', 1) = '' OR regexp_extract(record, '[{,][ \t\r\n]*"timestamp_utc"[ \t\r\n]*:[ \t\r\n]*((?:"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*"|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null))', 1) = 'null' THEN NULL WHEN starts_with(regexp_extract(record, '[{,][ \t\r\n]*"timestamp_utc"[ \t\r\n]*:[ \t\r\n]*((?:"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*"|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null))', 1), '"') THEN json_extract_string(regexp_extract(record, '[{,][ \t\r\n]*"timestamp_utc"[ \t\r\n]*:[ \t\r\n]*((?:"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*"|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null))', 1), '$') ELSE regexp_extract(record, '[{,][ \t\r\n]*"timestamp_utc"[ \t\r\n]*:[ \t\r\n]*((?:"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*"|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null))', 1) END, 1, 10) AS DATE) IS NOT NULL) AS ok, CASE WHEN trim(CASE WHEN regexp_extract(record, '[{,][ \t\r\n]*"amount"[ \t\r\n]*:[ \t\r\n]*((?:"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*"|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null))', 1) = '' OR regexp_extract(record, '[{,][ \t\r\n]*"amount"[ \t\r\n]*:[ \t\r\n]*((?:"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*"|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null))', 1) = 'null' THEN NULL WHEN starts_with(regexp_extract(record, '[{,][ \t\r\n]*"amount"[ \t\r\n]*:[ \t\r\n]*((?:"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*"|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null))', 1), '"') THEN json_extract_string(regexp_extract(record, '[{,][ \t\r\n]*"amount"[ \t\r\n]*:[ \t\r\n]*((?:"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*"|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null))', 1), '$') ELSE regexp_extract(record, '[{,][ \t\r\n]*"amount"[ \t\r\n]*:[ \t\r\n]*((?:"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*"|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null))', 1) END, ' ' || chr(9) || chr(13) || chr(10)) = 'NaN' THEN 'NaN'::FLOAT WHEN regexp_full_match(trim(CASE WHEN regexp_extract(record, '[{,][ \t\r\n]*"amount"[ \t\r\n]*:[ \t\r\n]*((?:"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*"|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null))', 1) = '' OR regexp_extract(record, '[{,][ \t\r\n]*"amount"[ \t\r\n]*:[ \t\r\n]*((?:"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*"|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null))', 1) = 'null' THEN NULL WHEN starts_with(regexp_extract(record, '[{,][ \t\r\n]*"amount"[ \t\r\n]*:[ \t\r\n]*((?:"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*"|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null))', 1), '"') THEN json_extract_string(regexp_extract(record, '[{,][ \t\r\n]*"amount"[ \t\r\n]*:[ \t\r\n]*((?:"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*"|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null))', 1), '$') ELSE regexp_extract(record, '[{,][ \t\r\n]*"amount"[ \t\r\n]*:[ \t\r\n]*((?:"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*"|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null))', 1) END, ' ' || chr(9) || chr(13) || chr(10)), '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?') THEN try_cast(trim(CASE WHEN regexp_extract(record, '[{,][ \t\r\n]*"amount"[ \t\r\n]*:[ \t\r\n]*((?:"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*"|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null))', 1) = '' OR regexp_extract(record, '[{,][ \t\r\n]*"amount"[ \t\r\n]*:[ \t\r\n]*((?:"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*"|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null))', 1) = 'null' THEN NULL WHEN starts_with(regexp_extract(record, '[{,][ \t\r\n]*"amount"[ \t\r\n]*:[ \t\r\n]*((?:"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*"|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null))', 1), '"') THEN json_extract_string(regexp_extract(record, '[{,][ \t\r\n]*"amount"[ \t\r\n]*:[ \t\r\n]*((?:"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*"|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null))', 1), '$') ELSE regexp_extract(record, '[{,][ \t\r\n]*"amount"[ \t\r\n]*:[ \t\r\n]*((?:"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*"|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null))', 1) END, ' ' || chr(9) || chr(13) || chr(10)) AS FLOAT) END AS amount FROM records
)
SELECT 'objects_read' AS stage, count(*) FILTER (WHERE is_read) AS row_count FROM split
UNION ALL SELECT 'objects_skipped', count(*) FILTER (WHERE NOT is_read) FROM split
UNION ALL SELECT 'unsplit_objects', count(*) FILTER (WHERE is_read AND recs IS NULL) FROM split
UNION ALL SELECT 'records', count(*) FROM fields
UNION ALL SELECT 'left_out', count(*) FILTER (WHERE NOT ok) FROM fields
UNION ALL SELECT 'written', count(*) FILTER (WHERE ok) FROM fields
UNION ALL SELECT 'null_amount', count(*) FILTER (WHERE ok AND amount IS NULL) FROM fields
UNION ALL SELECT 'nan_amount', count(*) FILTER (WHERE ok AND isnan(amount)) FROM fields
