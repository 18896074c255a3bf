-- Every coin's peak price in 2024-03-01 .. 2024-03-15 and the earliest time it occurred.
WITH counted AS (
  SELECT * FROM curated_ticks
  WHERE date BETWEEN DATE '2024-03-01' AND DATE '2024-03-15' AND amount IS NOT NULL AND NOT isnan(amount)
), peaks AS (
  SELECT base, max(amount) AS amount FROM counted GROUP BY base
)
SELECT p.base, min(c.datetime) AS datetime, p.amount
FROM peaks p JOIN counted c ON c.base = p.base AND c.amount = p.amount
GROUP BY p.base, p.amount
