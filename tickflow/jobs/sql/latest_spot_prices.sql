-- Every pair's latest quote with a non-null amount; equal times go to the higher quote id.
SELECT pair, quote_id, quote_ts, amount FROM (
  SELECT *, row_number() OVER (PARTITION BY pair ORDER BY quote_ts DESC, quote_id DESC) AS rn
  FROM quotes WHERE amount IS NOT NULL
) WHERE rn = 1
