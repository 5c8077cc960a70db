SELECT CAST(date // 100 AS INTEGER) AS month, accountId, count(*) AS n_legs,
       CAST(sum(cashOut) AS DECIMAL(38, 7)) AS sales, CAST(sum(cashIn) AS DECIMAL(38, 7)) AS purchases,
       CAST(sum(cashOut + cashIn) AS DECIMAL(38, 7)) AS net_cash
FROM trade_legs
GROUP BY 1, 2
