opening AS (
    SELECT symbol, accountId, nHeldShares FROM holdings_in_universe WHERE accountId IS NOT NULL AND nHeldShares > 0
),
handouts AS (
    SELECT symbol, nHeldShares, row_number() OVER (PARTITION BY symbol ORDER BY count(DISTINCT accountId) DESC, nHeldShares) AS place
    FROM opening GROUP BY symbol, nHeldShares
),
recipients AS (
    SELECT symbol, accountId, round(sum(nHeldShares), 3) AS received FROM adjusted_holdings
    WHERE (symbol, accountId) IN (SELECT (o.symbol, o.accountId) FROM opening o JOIN handouts h
                                  ON h.symbol = o.symbol AND h.nHeldShares = o.nHeldShares AND h.place = 1)
    GROUP BY symbol, accountId HAVING round(sum(nHeldShares), 3) > 0
)
SELECT r.symbol, m.month, count(*) AS nRecipients, count(*) FILTER (p.heldShares > 0) AS nHolding,
       sum(least(greatest(coalesce(p.heldShares, 0), 0), r.received)) / sum(r.received) AS keptRate
FROM recipients r JOIN months m ON m.month >= 139801
LEFT JOIN month_end_portfolios p ON p.month = m.month AND p.symbol = r.symbol AND p.accountId = r.accountId
GROUP BY r.symbol, m.month
