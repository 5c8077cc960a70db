SELECT date, symbol, accountId, CAST(sum(nTradeShares) AS BIGINT) AS nTradeShares,
       CAST(sum(cashOut) AS DECIMAL(38, 7)) AS cashOut, CAST(sum(cashIn) AS DECIMAL(38, 7)) AS cashIn
FROM trade_legs GROUP BY date, symbol, accountId
