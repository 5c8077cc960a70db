size_counts AS (
    SELECT symbol, nHeldShares, count(DISTINCT accountId) AS nHolders FROM holdings_in_universe GROUP BY 1, 2
),
modal AS (
    SELECT *, CAST(sum(nHolders) OVER (PARTITION BY symbol) AS BIGINT) AS nAllHolders,
           row_number() OVER (PARTITION BY symbol ORDER BY nHolders DESC, nHeldShares ASC NULLS LAST) AS rn
    FROM size_counts
)
SELECT CAST(row_number() OVER (ORDER BY nHolders DESC, symbol) AS INTEGER) AS rank,
       symbol, nHeldShares, nHolders, nAllHolders,
       CASE WHEN nAllHolders <> 0 THEN ((2000 * nHolders + nAllHolders) // (2 * nAllHolders)) / 1000 END
           AS shareOfHolders
FROM modal WHERE rn = 1
