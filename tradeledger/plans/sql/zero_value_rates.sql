zero_counts AS (
    SELECT count(*) FILTER (WHERE nTradeShares = 0) AS zs,
           count(*) FILTER (WHERE tradeSettlementValue = 0) AS zv, count(*) AS n
    FROM trades_in_universe
)
SELECT CASE WHEN n <> 0 THEN ((200000 * zs + n) // (2 * n)) / 100000 END AS zero_shares_rate,
       CASE WHEN n <> 0 THEN ((200000 * zv + n) // (2 * n)) / 100000 END AS zero_value_rate
FROM zero_counts
