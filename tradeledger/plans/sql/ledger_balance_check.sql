SELECT date, symbol, CAST(sum(nTradeShares) AS BIGINT) AS net_shares,
       CAST(sum(settlementValue) AS DECIMAL(38, 7)) AS net_value
FROM trade_legs GROUP BY date, symbol
HAVING sum(nTradeShares) <> 0 OR sum(settlementValue) <> 0
