group_sides AS (
    SELECT date, buyerBrokerGroup AS brokerGroup, tradeSettlementValue AS buy,
           CAST(NULL AS DECIMAL(36, 7)) AS sell
    FROM trades_in_universe
    UNION ALL
    SELECT date, sellerBrokerGroup, CAST(NULL AS DECIMAL(36, 7)), tradeSettlementValue FROM trades_in_universe
),
flows AS (
    SELECT date, brokerGroup, CAST(coalesce(sum(buy), 0) AS DECIMAL(38, 7)) AS buy_value,
           CAST(coalesce(sum(sell), 0) AS DECIMAL(38, 7)) AS sell_value
    FROM group_sides GROUP BY date, brokerGroup
)
SELECT *, CAST(sell_value - buy_value AS DECIMAL(38, 7)) AS net_value FROM flows
