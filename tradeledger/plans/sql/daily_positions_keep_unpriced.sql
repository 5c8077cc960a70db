kept_holdings AS (
    SELECT h.date, h.symbol, h.accountId,
           CASE WHEN coalesce(r.ratio, 1) <> 0
                THEN CAST(coalesce(h.nHeldShares, 1) AS DOUBLE) / coalesce(r.ratio, 1) END AS n,
           CAST(0 AS DECIMAL(36, 7)) AS cashOut, CAST(0 AS DECIMAL(36, 7)) AS cashIn
    FROM holdings_in_universe h LEFT JOIN adjustment_ratios r ON r.date = h.date AND r.symbol = h.symbol
),
kept_legs AS (
    SELECT l.date, l.symbol, l.accountId,
           CASE WHEN coalesce(r.ratio, 1) <> 0
                THEN CAST(l.nTradeShares AS DOUBLE) / coalesce(r.ratio, 1) END AS n,
           l.cashOut, l.cashIn
    FROM trade_legs l LEFT JOIN adjustment_ratios r ON r.date = l.date AND r.symbol = l.symbol
),
kept_net AS (
    SELECT date, symbol, accountId, sum(n) AS n, sum(cashOut) AS co, sum(cashIn) AS ci
    FROM (SELECT * FROM kept_holdings UNION ALL SELECT * FROM kept_legs) m
    GROUP BY date, symbol, accountId
)
SELECT date, symbol, accountId, sum(n) OVER w AS heldShares,
       CAST(sum(co) OVER w AS DECIMAL(38, 7)) AS netCashOut, CAST(sum(ci) OVER w AS DECIMAL(38, 7)) AS netCashIn
FROM kept_net
WINDOW w AS (PARTITION BY accountId, symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
