t AS (SELECT DISTINCT symbol, 1 AS trade FROM trades_in_universe WHERE symbol IS NOT NULL),
p AS (SELECT DISTINCT symbol, 1 AS portfolio FROM holdings_in_universe WHERE symbol IS NOT NULL),
c AS (SELECT DISTINCT symbol, 1 AS price FROM clean_prices WHERE symbol IS NOT NULL)
SELECT coalesce(t.symbol, p.symbol, c.symbol) AS symbol, t.trade, p.portfolio, c.price
FROM t FULL JOIN p ON p.symbol = t.symbol
FULL JOIN c ON c.symbol = coalesce(t.symbol, p.symbol)
