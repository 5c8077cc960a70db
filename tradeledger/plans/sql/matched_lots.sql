bought_lots AS (
    SELECT accountId, symbol, 0 AS date, CAST(sum(CAST(nHeldShares AS DECIMAL(28, 12))) AS DECIMAL(38, 12)) AS n, NULL AS paid
    FROM adjusted_holdings WHERE accountId IS NOT NULL AND nHeldShares > 0 GROUP BY accountId, symbol
    UNION ALL
    SELECT accountId, symbol, date, CAST(sum(CAST(nTradeShares AS DECIMAL(28, 12))) AS DECIMAL(38, 12)), CAST(sum(-cashIn) AS DOUBLE)
    FROM adjusted_legs WHERE accountId IS NOT NULL AND nTradeShares > 0 GROUP BY accountId, symbol, date
),
lots AS (
    SELECT *, sum(n) OVER (PARTITION BY accountId, symbol ORDER BY date) AS upto FROM bought_lots
),
day_sales AS (
    SELECT accountId, symbol, date, CAST(sum(-CAST(nTradeShares AS DECIMAL(28, 12))) AS DECIMAL(38, 12)) AS n,
           CAST(sum(cashOut) AS DOUBLE) AS earned
    FROM adjusted_legs WHERE accountId IS NOT NULL AND nTradeShares < 0 GROUP BY accountId, symbol, date
),
running_sales AS (
    SELECT s.*, sum(s.n) OVER w AS sold, coalesce(l.upto, 0) AS owned
    FROM day_sales s ASOF LEFT JOIN lots l ON l.accountId = s.accountId AND l.symbol = s.symbol AND s.date >= l.date
    WINDOW w AS (PARTITION BY s.accountId, s.symbol ORDER BY s.date)
),
covered_sales AS (
    SELECT *, sold - greatest(max(sold - owned) OVER (PARTITION BY accountId, symbol ORDER BY date), 0) AS upto
    FROM running_sales
),
sales AS (
    SELECT *, upto - coalesce(lag(upto) OVER (PARTITION BY accountId, symbol ORDER BY date), 0) AS covered FROM covered_sales
),
pieces AS (
    SELECT s.accountId, s.symbol, s.date AS saleDate, CASE WHEN l.date > 0 THEN l.date END AS purchaseDate,
           CAST(least(s.upto, l.upto) - greatest(s.upto - s.covered, l.upto - l.n) AS DOUBLE) AS shares,
           s.n AS sold, s.earned, l.paid AS paid, l.n AS lot
    FROM sales s JOIN lots l ON l.accountId = s.accountId AND l.symbol = s.symbol
     AND l.upto > s.upto - s.covered AND l.upto - l.n < s.upto
    UNION ALL
    SELECT accountId, symbol, date, NULL, CAST(n - covered AS DOUBLE), n, earned, NULL, NULL FROM sales
),
calendar AS (
    SELECT date, row_number() OVER (ORDER BY date) AS day FROM (SELECT DISTINCT date FROM clean_prices) d
)
SELECT p.accountId, p.symbol, p.saleDate, p.purchaseDate, any_value(s.day - b.day) AS tradingDays, sum(p.shares) AS shares,
       any_value(p.earned) * sum(p.shares) / any_value(p.sold) AS proceeds,
       CASE WHEN p.purchaseDate IS NOT NULL THEN any_value(p.paid) * sum(p.shares) / any_value(p.lot) END AS cost
FROM pieces p LEFT JOIN calendar s ON s.date = p.saleDate LEFT JOIN calendar b ON b.date = p.purchaseDate
GROUP BY p.accountId, p.symbol, p.saleDate, p.purchaseDate
HAVING sum(p.shares) >= 0.01
