SELECT * FROM trades_in_universe WHERE buyerAccountId = sellerAccountId
