-- One USD pair per poll and distinct non-null listed coin.
SELECT DISTINCT poll_id, c AS base, c || '-USD' AS pair
FROM (SELECT poll_id, unnest(coins) AS c FROM polls)
WHERE c IS NOT NULL
