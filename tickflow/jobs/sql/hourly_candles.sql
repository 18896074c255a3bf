-- Opening, highest, lowest and closing price of each coin and UTC hour.
WITH counted AS (
  SELECT base, date_trunc('hour', datetime) AS hour_start, datetime, amount
  FROM curated_ticks WHERE amount IS NOT NULL AND NOT isnan(amount)
), hours AS (
  SELECT base, hour_start, min(datetime) AS first_time, max(datetime) AS last_time,
         max(amount) AS high, min(amount) AS low, count(*) AS ticks
  FROM counted GROUP BY base, hour_start
)
SELECT h.base, h.hour_start,
       max(c.amount) FILTER (WHERE c.datetime = h.first_time) AS open, h.high, h.low,
       max(c.amount) FILTER (WHERE c.datetime = h.last_time) AS close, h.ticks
FROM hours h JOIN counted c ON c.base = h.base AND c.hour_start = h.hour_start
GROUP BY h.base, h.hour_start, h.high, h.low, h.ticks
