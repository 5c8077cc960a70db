-- What the trade table was at the end of each month: repeated rows count once.
known_trades AS (
    SELECT DISTINCT m.month, t.date, t.symbol, buyerAccount, sellerAccount, shares, price,
           CASE WHEN settlementValue IS NULL OR settlementValue = 0 THEN shares * price ELSE settlementValue END AS value,
           buyerBroker, sellerBroker, buyerBrokerGroup, sellerBrokerGroup
    FROM months m JOIN merged t
      ON t.date // 100 <= m.month AND CAST(regexp_extract(t.file_name, 'trades_([0-9]{6})', 1) AS INTEGER) <= m.month
),
known_legs AS (
    SELECT t.month, s.clean AS symbol, unnest([buyerAccount, sellerAccount]) AS accountId,
           unnest([shares, -shares]) / CASE WHEN r.ratio <> 0 THEN r.ratio END AS moved
    FROM known_trades t JOIN sym_map s ON s.raw = t.symbol JOIN universe u ON u.symbol = s.clean
    JOIN adjustment_ratios r ON r.date = t.date AND r.symbol = s.clean
),
balances AS (
    SELECT month, symbol, accountId, sum(first) AS firstShares, sum(final) AS finalShares
    FROM (
        SELECT month, symbol, accountId, moved AS first, 0 AS final FROM known_legs WHERE moved IS NOT NULL
        UNION ALL
        SELECT m.month, symbol, accountId, 0, nTradeShares FROM adjusted_legs l JOIN months m ON l.date // 100 <= m.month
        WHERE nTradeShares IS NOT NULL
        UNION ALL
        SELECT m.month, symbol, accountId, nHeldShares, nHeldShares FROM adjusted_holdings h JOIN months m ON h.date // 100 <= m.month
        WHERE nHeldShares IS NOT NULL
    ) b
    GROUP BY month, symbol, accountId
)
SELECT month, symbol, accountId, round(firstShares, 3) AS firstShares, round(finalShares, 3) AS finalShares
FROM balances WHERE abs(firstShares - finalShares) >= 0.01
