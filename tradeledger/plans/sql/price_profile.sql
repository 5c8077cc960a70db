SELECT CAST(min(date) AS INTEGER) AS min_date, CAST(max(date) AS INTEGER) AS max_date,
       count(DISTINCT symbol) AS n_symbols,
       count(DISTINCT CASE WHEN date = (SELECT min(date) FROM clean_prices) THEN symbol END) AS n_first,
       count(DISTINCT CASE WHEN date = (SELECT max(date) FROM clean_prices) THEN symbol END) AS n_last
FROM clean_prices
