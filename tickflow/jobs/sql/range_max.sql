-- Highest BTC price dated 2024-03-01 .. 2024-03-15, ignoring null and NaN; always one row.
SELECT max(amount) FILTER (WHERE amount IS NOT NULL AND NOT isnan(amount)) AS max_amount
FROM curated_ticks
WHERE base = 'BTC' AND date BETWEEN DATE '2024-03-01' AND DATE '2024-03-15'
