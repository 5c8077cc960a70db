SELECT * FROM trade_legs
