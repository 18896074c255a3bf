-- Max-price requests answered over ticks taken from each poll's latest USD quotes.
WITH wanted AS (
  SELECT DISTINCT p.poll_id, p.poll_ts, c AS base, c || '-USD' AS pair
  FROM (SELECT poll_id, poll_ts, unnest(coins) AS c FROM polls) p
  WHERE c IS NOT NULL
), ranked AS (
  SELECT w.poll_id, w.base, w.pair, q.quote_id, q.quote_ts, q.amount,
         row_number() OVER (PARTITION BY w.poll_id, w.base ORDER BY q.quote_ts DESC, q.quote_id DESC) AS rn
  FROM wanted w JOIN quotes q ON q.pair = w.pair AND q.quote_ts <= w.poll_ts AND q.amount IS NOT NULL
), snap AS (SELECT r.*, p.poll_ts FROM ranked r JOIN polls p USING (poll_id) WHERE rn = 1), ticks AS (
  SELECT CASE WHEN trim(amount, ' ' || chr(9) || chr(13) || chr(10)) = 'NaN' THEN 'NaN'::FLOAT WHEN regexp_full_match(trim(amount, ' ' || chr(9) || chr(13) || chr(10)), '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?') THEN try_cast(trim(amount, ' ' || chr(9) || chr(13) || chr(10)) AS FLOAT) END AS amount, base, date_trunc('second', timezone('UTC', poll_ts)) AS datetime,
         CAST(timezone('UTC', poll_ts) AS DATE) AS date
  FROM snap WHERE base IN ('BTC', 'ETH', 'XRP')
),
raw AS (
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
  FROM parsed p JOIN ticks t
    ON t.base = p.coin AND t.date BETWEEN p.start_date AND p.end_date
   AND t.amount IS NOT NULL AND NOT isnan(t.amount)
)
SELECT p.request_id, p.coin, p.start_date, p.end_date,
       CASE WHEN p.coin IS NULL OR p.start_date IS NULL OR p.end_date IS NULL THEN 'invalid'
            WHEN h.request_id IS NULL THEN 'no_data' ELSE 'ok' END AS status,
       h.datetime, h.amount
FROM parsed p LEFT JOIN hits h ON h.request_id = p.request_id AND h.rn = 1

