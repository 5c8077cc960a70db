SELECT date, symbol, count(*) AS n_trades, CAST(sum(nTradeShares) AS BIGINT) AS shares,
       CAST(sum(tradeSettlementValue) AS DECIMAL(38, 7)) AS value
FROM trades_in_universe GROUP BY date, symbol
