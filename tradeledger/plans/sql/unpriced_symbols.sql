SELECT DISTINCT symbol
FROM (SELECT symbol FROM trades_in_universe UNION SELECT symbol FROM holdings_in_universe) u
WHERE symbol IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM clean_prices c WHERE c.symbol = u.symbol)
