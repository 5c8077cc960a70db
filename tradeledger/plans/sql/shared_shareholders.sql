held AS (
    SELECT month, symbol, accountId FROM month_end_portfolios WHERE accountId IS NOT NULL AND heldShares > 0
),
holders AS (SELECT month, symbol, count(*) AS n FROM held GROUP BY month, symbol)
SELECT p.*, a.n AS nHolders1, b.n AS nHolders2, nBoth / (a.n + b.n - nBoth) AS overlap
FROM (
    SELECT x.month, x.symbol AS symbol1, y.symbol AS symbol2, count(*) AS nBoth
    FROM held x JOIN held y ON x.month = y.month AND x.accountId = y.accountId AND x.symbol < y.symbol
    GROUP BY x.month, x.symbol, y.symbol
) p
JOIN holders a ON a.month = p.month AND a.symbol = symbol1
JOIN holders b ON b.month = p.month AND b.symbol = symbol2
