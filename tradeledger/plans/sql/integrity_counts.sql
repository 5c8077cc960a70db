SELECT 'negative_holdings' AS "check", count(*) FILTER (WHERE nHeldShares < 0) AS n FROM holdings_in_universe
UNION ALL SELECT 'zero_share_legs', count(*) FILTER (WHERE nTradeShares = 0) FROM trade_legs
UNION ALL SELECT 'zero_value_trades', count(*) FILTER (WHERE tradeSettlementValue = 0) FROM trades_in_universe
UNION ALL SELECT 'positive_cash_in', count(*) FILTER (WHERE cashIn > 0) FROM trade_legs
UNION ALL SELECT 'negative_cash_out', count(*) FILTER (WHERE cashOut < 0) FROM trade_legs
