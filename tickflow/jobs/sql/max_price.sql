-- BTC peak price in 2024-03-01 .. 2024-03-15 with the earliest time it occurred.
SELECT datetime, amount
FROM curated_ticks
WHERE base = 'BTC' AND date BETWEEN DATE '2024-03-01' AND DATE '2024-03-15'
  AND amount IS NOT NULL AND NOT isnan(amount)
ORDER BY amount DESC, datetime ASC
LIMIT 1
