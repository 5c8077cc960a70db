purchases AS (
    SELECT date, symbol, accountId, nTradeShares, CAST(-cashIn * 10000000 AS DECIMAL(38, 0)) AS paid
    FROM adjusted_legs WHERE accountId IS NOT NULL AND nTradeShares > 0 AND cashIn < 0
),
sales AS (SELECT DISTINCT date, symbol, accountId FROM adjusted_legs WHERE accountId IS NOT NULL AND nTradeShares < 0),
owned AS (
    SELECT d.accountId, d.date, p.symbol, CAST(sum(p.paid) AS DOUBLE) / sum(p.nTradeShares) AS cost
    FROM (SELECT DISTINCT accountId, date FROM sales) d
    JOIN purchases p ON p.accountId = d.accountId AND p.date < d.date
    GROUP BY d.accountId, d.date, p.symbol
),
judged AS (
    SELECT o.accountId, c.price > o.cost AS gain, c.price < o.cost AS loss, s.symbol IS NOT NULL AS realized
    FROM owned o
    ASOF JOIN repaired_daily_positions h ON h.accountId = o.accountId AND h.symbol = o.symbol AND o.date > h.date
    JOIN (SELECT date, symbol, max(close_price_adjusted) AS price FROM clean_prices GROUP BY date, symbol) c
      ON c.date = o.date AND c.symbol = o.symbol
    LEFT JOIN sales s ON s.accountId = o.accountId AND s.symbol = o.symbol AND s.date = o.date
    WHERE h.heldShares > 0 AND (c.price > o.cost OR c.price < o.cost)
)
SELECT *, realizedGains / nullif(realizedGains + paperGains, 0) AS gainsRealizedRate,
       realizedLosses / nullif(realizedLosses + paperLosses, 0) AS lossesRealizedRate
FROM (
    SELECT accountId, count(*) FILTER (gain AND realized) AS realizedGains,
           count(*) FILTER (gain AND NOT realized) AS paperGains,
           count(*) FILTER (loss AND realized) AS realizedLosses,
           count(*) FILTER (loss AND NOT realized) AS paperLosses
    FROM judged GROUP BY accountId
) c
