SELECT date, symbol, accountId, nHeldShares FROM adjusted_holdings
