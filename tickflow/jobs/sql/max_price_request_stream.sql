-- Every max-price request answered once against the curated table.
WITH raw AS (
  SELECT request_id,
         map_extract(params, 'coin')[1] AS coin,
         map_extract(params, 'start_date')[1] AS s,
         map_extract(params, 'end_date')[1] AS e
  FROM price_requests
), parsed AS (
  SELECT request_id, coin,
         CASE WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
              THEN try_cast(printf('%s-%02d-%02d', split_part(s, '-', 1), split_part(s, '-', 2)::INT,
                                   split_part(s, '-', 3)::INT) AS DATE) END AS start_date,
         CASE WHEN regexp_full_match(e, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
              THEN try_cast(printf('%s-%02d-%02d', split_part(e, '-', 1), split_part(e, '-', 2)::INT,
                                   split_part(e, '-', 3)::INT) AS DATE) END AS end_date
  FROM raw
), hits AS (
  SELECT p.request_id, t.amount, t.datetime,
         row_number() OVER (PARTITION BY p.request_id ORDER BY t.amount DESC, t.datetime ASC) AS rn
  FROM parsed p JOIN curated_ticks t
    ON t.base = p.coin AND t.date BETWEEN p.start_date AND p.end_date
   AND t.amount IS NOT NULL AND NOT isnan(t.amount)
)
SELECT p.request_id, p.coin, p.start_date, p.end_date,
       CASE WHEN p.coin IS NULL OR p.start_date IS NULL OR p.end_date IS NULL THEN 'invalid'
            WHEN h.request_id IS NULL THEN 'no_data' ELSE 'ok' END AS status,
       h.datetime, h.amount
FROM parsed p LEFT JOIN hits h ON h.request_id = p.request_id AND h.rn = 1

