SELECT p.date, p.symbol, p.accountId, p.heldShares, c.close_price_adjusted,
       p.heldShares * c.close_price_adjusted AS value
FROM daily_positions p LEFT JOIN clean_prices c ON c.date = p.date AND c.symbol = p.symbol
