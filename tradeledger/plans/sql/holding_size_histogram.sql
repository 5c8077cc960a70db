size_counts AS (
    SELECT symbol, nHeldShares, count(DISTINCT accountId) AS nHolders FROM holdings_in_universe GROUP BY 1, 2
)
SELECT symbol, nHeldShares, nHolders, CAST(sum(nHolders) OVER (PARTITION BY symbol) AS BIGINT) AS nAllHolders
FROM size_counts
