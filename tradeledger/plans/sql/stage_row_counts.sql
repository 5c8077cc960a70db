SELECT 'raw_trades' AS stage, count(*) AS n_rows FROM merged
UNION ALL SELECT 'cleaned_trades', count(*) FROM clean_trades
UNION ALL SELECT 'universe', count(*) FROM universe
UNION ALL SELECT 'trades_in_universe', count(*) FROM trades_in_universe
UNION ALL SELECT 'legs', count(*) FROM trade_legs
UNION ALL SELECT 'adjusted_legs', count(*) FROM adjusted_legs
UNION ALL SELECT 'raw_holdings', count(*) FROM holding_snapshot
UNION ALL SELECT 'cleaned_holdings', count(*) FROM clean_holdings
UNION ALL SELECT 'holdings_in_universe', count(*) FROM holdings_in_universe
UNION ALL SELECT 'adjusted_holdings', count(*) FROM adjusted_holdings
UNION ALL SELECT 'prices', count(*) FROM clean_prices
UNION ALL SELECT 'daily_positions', count(*) FROM daily_positions
UNION ALL SELECT 'invalid_pairs', count(*) FROM invalid_holdings
