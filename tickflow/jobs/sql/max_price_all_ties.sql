-- Every BTC tick in 2024-03-01 .. 2024-03-15 at the range's peak price.
WITH counted AS (
  SELECT * FROM curated_ticks
  WHERE base = 'BTC' AND date BETWEEN DATE '2024-03-01' AND DATE '2024-03-15'
), peak AS (
  SELECT max(amount) FILTER (WHERE amount IS NOT NULL AND NOT isnan(amount)) AS p FROM counted
)
SELECT datetime, amount FROM counted, peak WHERE amount = p
