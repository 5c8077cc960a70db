entrants AS (
    SELECT accountId, min(date // 100) AS entryMonth FROM trade_legs
    WHERE accountId IS NOT NULL
      AND accountId NOT IN (SELECT accountId FROM holdings_in_universe WHERE accountId IS NOT NULL)
    GROUP BY accountId
)
SELECT CAST(entryMonth AS INTEGER) AS entryMonth, CAST(l.date // 100 AS INTEGER) AS month, any_value(c.n) AS nEntrants,
       count(DISTINCT l.accountId) AS nActive,
       CAST(coalesce(sum(abs(l.settlementValue)), 0) AS DECIMAL(38, 7)) AS grossValue
FROM trade_legs l JOIN entrants e USING (accountId)
JOIN (SELECT entryMonth, count(*) AS n FROM entrants GROUP BY entryMonth) c USING (entryMonth)
GROUP BY entryMonth, l.date // 100
