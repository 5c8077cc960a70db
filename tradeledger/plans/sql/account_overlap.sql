traders AS (
    SELECT DISTINCT accountId FROM (SELECT buyerAccountId AS accountId FROM trades_in_universe
                                    UNION ALL SELECT sellerAccountId FROM trades_in_universe) a
),
holders AS (SELECT DISTINCT accountId FROM holdings_in_universe),
coverage AS (
    SELECT CASE WHEN t.present = 1 THEN 1 ELSE 0 END AS trade,
           CASE WHEN h.present = 1 THEN 1 ELSE 0 END AS portfolio
    FROM (SELECT accountId, 1 AS present FROM traders) t
    FULL JOIN (SELECT accountId, 1 AS present FROM holders) h ON h.accountId = t.accountId
),
k AS (
    SELECT count(*) FILTER (WHERE trade = 1 AND portfolio = 0) AS a, count(*) FILTER (WHERE trade = 1) AS b,
           count(*) FILTER (WHERE portfolio = 1 AND trade = 0) AS c, count(*) FILTER (WHERE portfolio = 1) AS d
    FROM coverage
)
SELECT CASE WHEN b <> 0 THEN ((20000 * a + b) // (2 * b)) / 100 END AS pct_traders_without_holding,
       CASE WHEN d <> 0 THEN ((20000 * c + d) // (2 * d)) / 100 END AS pct_holders_never_trading
FROM k
