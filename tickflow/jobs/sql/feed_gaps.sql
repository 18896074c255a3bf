-- Stretches of minutes without a tick between a coin's first and last one.
WITH covered AS (
  SELECT DISTINCT base, date_trunc('minute', datetime) AS minute FROM curated_ticks
), steps AS (
  SELECT base, lag(minute) OVER (PARTITION BY base ORDER BY minute) AS before, minute AS after FROM covered
)
SELECT base, before + INTERVAL 1 MINUTE AS gap_start, after - INTERVAL 1 MINUTE AS gap_end,
       date_diff('minute', before, after) - 1 AS minutes
FROM steps WHERE date_diff('minute', before, after) > 1
