-- The BTC peak of 2024-03-01 .. 2024-03-15 and the earliest time of any row at that price.
WITH peak AS (
  SELECT max(amount) FILTER (WHERE amount IS NOT NULL AND NOT isnan(amount)) AS p
  FROM curated_ticks
  WHERE base = 'BTC' AND date BETWEEN DATE '2024-03-01' AND DATE '2024-03-15'
)
SELECT min(t.datetime) AS datetime, max(t.amount) AS amount
FROM curated_ticks t JOIN peak ON t.amount = peak.p
HAVING count(*) > 0
