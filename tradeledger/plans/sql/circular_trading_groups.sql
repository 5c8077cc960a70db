sales AS (
    SELECT date, symbol, sellerAccountId AS seller, buyerAccountId AS buyer, CAST(sum(nTradeShares) AS BIGINT) AS shares
    FROM trades_in_universe WHERE nTradeShares > 0 AND buyerAccountId <> sellerAccountId
    GROUP BY date, symbol, sellerAccountId, buyerAccountId
),
circles AS (
    WITH RECURSIVE reached AS (
        SELECT date, symbol, seller AS a, buyer AS b FROM sales
        UNION
        SELECT r.date, r.symbol, r.a, s.buyer FROM reached r
        JOIN sales s ON s.date = r.date AND s.symbol = r.symbol AND s.seller = r.b
    )
    SELECT x.date, x.symbol, x.a AS account, min(x.b) AS groupId
    FROM reached x JOIN reached y ON y.date = x.date AND y.symbol = x.symbol AND y.a = x.b AND y.b = x.a
    GROUP BY x.date, x.symbol, x.a
),
inside AS (
    SELECT s.*, a.groupId FROM sales s
    JOIN circles a ON a.date = s.date AND a.symbol = s.symbol AND a.account = s.seller
    JOIN circles b ON b.date = s.date AND b.symbol = s.symbol AND b.account = s.buyer AND b.groupId = a.groupId
)
SELECT date, symbol, accountId, groupId, count(*) OVER (PARTITION BY date, symbol, groupId) AS nAccounts,
       CAST(sum(sold) AS BIGINT) AS soldShares, CAST(sum(bought) AS BIGINT) AS boughtShares
FROM (
    SELECT date, symbol, groupId, seller AS accountId, shares AS sold, 0 AS bought FROM inside
    UNION ALL
    SELECT date, symbol, groupId, buyer, 0, shares FROM inside
) b
GROUP BY date, symbol, groupId, accountId
