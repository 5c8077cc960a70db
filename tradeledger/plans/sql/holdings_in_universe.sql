SELECT * FROM holdings_in_universe
