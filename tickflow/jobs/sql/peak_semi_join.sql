-- Every row of the whole table priced at the BTC peak of 2024-03-01 .. 2024-03-15.
WITH peak AS (
  SELECT max(amount) FILTER (WHERE amount IS NOT NULL AND NOT isnan(amount)) AS p
  FROM curated_ticks
  WHERE base = 'BTC' AND date BETWEEN DATE '2024-03-01' AND DATE '2024-03-15'
)
SELECT datetime, amount FROM curated_ticks WHERE amount IN (SELECT p FROM peak)
