-- Coin and yyyy-M-d dates of every max-price request, and whether all three are present.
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
)
SELECT request_id, coin, start_date, end_date,
       coin IS NOT NULL AND start_date IS NOT NULL AND end_date IS NOT NULL AS valid
FROM parsed
