-- Alerts on polled BTC quotes above 27500.
WITH wanted AS (
  SELECT DISTINCT p.poll_id, p.poll_ts, c AS base, c || '-USD' AS pair
  FROM (SELECT poll_id, poll_ts, unnest(coins) AS c FROM polls) p
  WHERE c IS NOT NULL
), ranked AS (
  SELECT w.poll_id, w.base, w.pair, q.quote_id, q.quote_ts, q.amount,
         row_number() OVER (PARTITION BY w.poll_id, w.base ORDER BY q.quote_ts DESC, q.quote_id DESC) AS rn
  FROM wanted w JOIN quotes q ON q.pair = w.pair AND q.quote_ts <= w.poll_ts AND q.amount IS NOT NULL
), snap AS (SELECT r.*, p.poll_ts FROM ranked r JOIN polls p USING (poll_id) WHERE rn = 1), priced AS (
  SELECT poll_id, base, date_trunc('second', timezone('UTC', poll_ts)) AS datetime, CASE WHEN trim(amount, ' ' || chr(9) || chr(13) || chr(10)) = 'NaN' THEN 'NaN'::DOUBLE WHEN regexp_full_match(trim(amount, ' ' || chr(9) || chr(13) || chr(10)), '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?') THEN try_cast(trim(amount, ' ' || chr(9) || chr(13) || chr(10)) AS DOUBLE) END AS amount FROM snap
)
SELECT poll_id, base, datetime, amount, base || ' price update' AS subject,
       base || ' value surpassed threshold, now trading at ' || CAST(amount AS VARCHAR) || ' USD' AS message
FROM priced WHERE base = 'BTC' AND amount > 27500 AND NOT isnan(amount)
