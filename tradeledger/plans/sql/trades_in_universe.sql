SELECT * FROM trades_in_universe
