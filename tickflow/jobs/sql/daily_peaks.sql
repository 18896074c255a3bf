-- One peak per coin and date, its earliest time, and the day's row count.
WITH days AS (
  SELECT base, date,
         max(amount) FILTER (WHERE amount IS NOT NULL AND NOT isnan(amount)) AS peak,
         count(*) AS ticks
  FROM curated_ticks GROUP BY base, date
)
SELECT d.base, d.date, d.peak,
       (SELECT min(t.datetime) FROM curated_ticks t
        WHERE t.base = d.base AND t.date = d.date AND t.amount = d.peak) AS peak_datetime,
       d.ticks
FROM days d
WHERE d.peak IS NOT NULL
