-- BTC curated ticks dated 2024-03-01 .. 2024-03-15, both ends included, all nine columns.
SELECT amount, currency, date, datetime, base, year, month, day, hour
FROM curated_ticks
WHERE base = 'BTC' AND date BETWEEN DATE '2024-03-01' AND DATE '2024-03-15'
