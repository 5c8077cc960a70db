SELECT DISTINCT p.date, m.clean AS symbol, p.close_price, p.close_price_adjusted, p.shrout, p.mktcap
FROM clean_prices p LEFT JOIN sym_map m ON m.raw = p.symbol
