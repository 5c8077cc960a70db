broker_sides AS (
    SELECT date, symbol, buyerBroker AS broker, nTradeShares, -tradeSettlementValue AS v FROM trades_in_universe
    UNION ALL
    SELECT date, symbol, sellerBroker, -nTradeShares, tradeSettlementValue FROM trades_in_universe
),
broker_net AS (
    SELECT l.date, l.symbol, l.broker,
           sum(CASE WHEN r.ratio <> 0 THEN CAST(l.nTradeShares AS DOUBLE) / r.ratio END) AS n,
           sum(CASE WHEN l.v > 0 THEN l.v ELSE 0 END) AS co,
           sum(CASE WHEN l.v < 0 THEN l.v ELSE 0 END) AS ci
    FROM broker_sides l JOIN adjustment_ratios r ON r.date = l.date AND r.symbol = l.symbol
    GROUP BY l.date, l.symbol, l.broker
)
SELECT date, symbol, broker, sum(n) OVER w AS heldShares,
       CAST(sum(co) OVER w AS DECIMAL(38, 7)) AS netCashOut, CAST(sum(ci) OVER w AS DECIMAL(38, 7)) AS netCashIn
FROM broker_net
WINDOW w AS (PARTITION BY broker, symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
