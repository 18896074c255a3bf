-- For each poll and listed coin, the latest USD quote at or before the poll (brute force).
WITH wanted AS (
  SELECT DISTINCT p.poll_id, p.poll_ts, c AS base, c || '-USD' AS pair
  FROM (SELECT poll_id, poll_ts, unnest(coins) AS c FROM polls) p
  WHERE c IS NOT NULL
), ranked AS (
  SELECT w.poll_id, w.base, w.pair, q.quote_id, q.quote_ts, q.amount,
         row_number() OVER (PARTITION BY w.poll_id, w.base ORDER BY q.quote_ts DESC, q.quote_id DESC) AS rn
  FROM wanted w JOIN quotes q ON q.pair = w.pair AND q.quote_ts <= w.poll_ts AND q.amount IS NOT NULL
)
SELECT poll_id, base, pair, quote_id, quote_ts, amount FROM ranked WHERE rn = 1
