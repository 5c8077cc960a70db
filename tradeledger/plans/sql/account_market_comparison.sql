account_months AS (
    SELECT a.accountId, m.month, (SELECT max(p.month) FROM months p WHERE p.month < m.month) AS previous
    FROM (SELECT accountId, min(date // 100) AS entered FROM daily_positions
          WHERE accountId IS NOT NULL GROUP BY accountId) a JOIN months m ON m.month >= a.entered
),
month_end_state AS (
    SELECT m.month, r.symbol, r.accountId, arg_max(r.heldShares, r.date) AS held, max(r.receivedShares) AS received
    FROM repaired_daily_positions r JOIN months m ON r.date // 100 <= m.month
    WHERE r.accountId IS NOT NULL GROUP BY m.month, r.symbol, r.accountId
),
month_end_worth AS (
    SELECT s.month, s.accountId, sum(CAST(s.held * c.close AS DECIMAL(28, 6))) AS worth,
           sum(CAST((s.received - coalesce(b.received, 0)) * c.close AS DECIMAL(28, 6))) AS received
    FROM month_end_state s
    LEFT JOIN month_close c ON c.month = s.month AND c.symbol = s.symbol
    LEFT JOIN month_end_state b ON b.accountId = s.accountId AND b.symbol = s.symbol
         AND b.month = (SELECT max(p.month) FROM months p WHERE p.month < s.month)
    GROUP BY s.month, s.accountId
),
month_cash AS (
    SELECT accountId, date // 100 AS month, CAST(sum(cashOut + cashIn) AS DECIMAL(38, 7)) AS cash
    FROM adjusted_legs GROUP BY accountId, date // 100
),
account_monthly_profit AS (
    SELECT accountId, month, round(startValue) / 1e7 AS startValue, round(endValue) / 1e7 AS endValue,
           round(receivedValue) / 1e7 AS receivedValue, netCash,
           round(endValue - startValue - receivedValue + netCash * 10000000) / 1e7 AS profit
    FROM (
        SELECT a.accountId, a.month, coalesce(b.worth, 0) AS startValue, coalesce(e.worth, 0) AS endValue,
               coalesce(e.received, 0) AS receivedValue, coalesce(c.cash, 0) AS netCash
        FROM account_months a
        LEFT JOIN month_end_worth e ON e.accountId = a.accountId AND e.month = a.month
        LEFT JOIN month_end_worth b ON b.accountId = a.accountId AND b.month = a.previous
        LEFT JOIN month_cash c ON c.accountId = a.accountId AND c.month = a.month
        WHERE a.month >= 139802
    ) v
),
rates AS (
    SELECT e.month, sum(c.mktcap * e.close / s.close) / sum(c.mktcap) - 1 AS rate
    FROM month_close e
    JOIN month_close s ON s.symbol = e.symbol AND s.month = (SELECT max(p.month) FROM months p WHERE p.month < e.month)
    JOIN (SELECT symbol, date, max(mktcap) AS mktcap FROM clean_prices GROUP BY symbol, date) c
      ON c.symbol = s.symbol AND c.date = s.price_date
    WHERE c.mktcap > 0 AND s.close > 0 AND e.symbol IN (SELECT symbol FROM universe)
    GROUP BY e.month
)
SELECT accountId, count(*) AS nMonths, round(sum(profit), 7) AS profit,
       round(sum(startValue * coalesce(rate, 0)), 7) AS marketProfit,
       round(sum(profit) - sum(startValue * coalesce(rate, 0)), 7) AS excessProfit
FROM account_monthly_profit LEFT JOIN rates USING (month) WHERE startValue > 0 GROUP BY accountId
