-- Tick records of notified objects with the price as a 64-bit number.
WITH entries AS (
  SELECT event_id, CAST(generate_subscripts(Records, 1) - 1 AS INTEGER) AS entry_index, unnest(Records) AS e
  FROM file_events
), keys AS (
  SELECT event_id, entry_index, e.s3.bucket.name AS bucket, e.s3.object.key AS raw_key,
         CASE WHEN regexp_matches(e.s3.object.key, '%(?:[^0-9A-Fa-f]|[0-9A-Fa-f][^0-9A-Fa-f]|[0-9A-Fa-f]?$)')
              THEN e.s3.object.key ELSE url_decode(replace(e.s3.object.key, '+', ' ')) END AS decoded_key
  FROM entries
), named AS (
  SELECT object_key, body FROM landed_objects WHERE object_key IN (SELECT decoded_key FROM keys)
), records AS (
  SELECT object_key, unnest(recs) AS record, CAST(generate_subscripts(recs, 1) - 1 AS INTEGER) AS record_index
  FROM (SELECT object_key, CASE WHEN regexp_full_match(body, '[ \t\r\n]*(?:\{[ \t\r\n]*(?:"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*"[ \t\r\n]*:[ \t\r\n]*(?:"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*"|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null)[ \t\r\n]*(?:,[ \t\r\n]*"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*"[ \t\r\n]*:[ \t\r\n]*(?:"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*"|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null)[ \t\r\n]*)*)?\}[ \t\r\n]*)+') THEN regexp_extract_all(body, '\{[ \t\r\n]*(?:"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*"[ \t\r\n]*:[ \t\r\n]*(?:"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*"|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null)[ \t\r\n]*(?:,[ \t\r\n]*"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*"[ \t\r\n]*:[ \t\r\n]*(?:"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*"|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null)[ \t\r\n]*)*)?\}') END AS recs FROM named) WHERE recs IS NOT NULL
), fields AS (
  SELECT *, CASE WHEN regexp_extract(record, '[{,][ \t\r\n]*"amount"[ \t\r\n]*:[ \t\r\n]*((?:"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*"|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null))', 1) = '' OR regexp_extract(record, '[{,][ \t\r\n]*"amount"[ \t\r\n]*:[ \t\r\n]*((?:"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*"|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null))', 1) = 'null' THEN NULL WHEN starts_with(regexp_extract(record, '[{,][ \t\r\n]*"amount"[ \t\r\n]*:[ \t\r\n]*((?:"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*"|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null))', 1), '"') THEN json_extract_string(regexp_extract(record, '[{,][ \t\r\n]*"amount"[ \t\r\n]*:[ \t\r\n]*((?:"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*"|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null))', 1), '$') ELSE regexp_extract(record, '[{,][ \t\r\n]*"amount"[ \t\r\n]*:[ \t\r\n]*((?:"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*"|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null))', 1) END AS amount, CASE WHEN regexp_extract(record, '[{,][ \t\r\n]*"base"[ \t\r\n]*:[ \t\r\n]*((?:"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*"|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null))', 1) = '' OR regexp_extract(record, '[{,][ \t\r\n]*"base"[ \t\r\n]*:[ \t\r\n]*((?:"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*"|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null))', 1) = 'null' THEN NULL WHEN starts_with(regexp_extract(record, '[{,][ \t\r\n]*"base"[ \t\r\n]*:[ \t\r\n]*((?:"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*"|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null))', 1), '"') THEN json_extract_string(regexp_extract(record, '[{,][ \t\r\n]*"base"[ \t\r\n]*:[ \t\r\n]*((?:"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*"|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null))', 1), '$') ELSE regexp_extract(record, '[{,][ \t\r\n]*"base"[ \t\r\n]*:[ \t\r\n]*((?:"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*"|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null))', 1) END AS base, CASE WHEN regexp_extract(record, '[{,][ \t\r\n]*"timestamp_utc"[ \t\r\n]*:[ \t\r\n]*((?:"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*"|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null))', 1) = '' OR regexp_extract(record, '[{,][ \t\r\n]*"timestamp_utc"[ \t\r\n]*:[ \t\r\n]*((?:"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*"|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null))', 1) = 'null' THEN NULL WHEN starts_with(regexp_extract(record, '[{,][ \t\r\n]*"timestamp_utc"[ \t\r\n]*:[ \t\r\n]*((?:"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*"|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null))', 1), '"') THEN json_extract_string(regexp_extract(record, '[{,][ \t\r\n]*"timestamp_utc"[ \t\r\n]*:[ \t\r\n]*((?:"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*"|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null))', 1), '$') ELSE regexp_extract(record, '[{,][ \t\r\n]*"timestamp_utc"[ \t\r\n]*:[ \t\r\n]*((?:"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*"|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null))', 1) END AS timestamp_utc,
         starts_with(regexp_extract(record, '[{,][ \t\r\n]*"base"[ \t\r\n]*:[ \t\r\n]*((?:"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*"|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null))', 1), '"') AS base_is_string
  FROM records
)
SELECT object_key, record_index, base, amount AS amount_text, CASE WHEN trim(amount, ' ' || chr(9) || chr(13) || chr(10)) = 'NaN' THEN 'NaN'::DOUBLE WHEN regexp_full_match(trim(amount, ' ' || chr(9) || chr(13) || chr(10)), '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?') THEN try_cast(trim(amount, ' ' || chr(9) || chr(13) || chr(10)) AS DOUBLE) END AS price FROM fields
