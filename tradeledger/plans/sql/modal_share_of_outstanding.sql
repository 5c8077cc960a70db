size_counts AS (
    SELECT symbol, nHeldShares, count(DISTINCT accountId) AS nHolders FROM holdings_in_universe GROUP BY 1, 2
),
modal AS (
    SELECT *, CAST(sum(nHolders) OVER (PARTITION BY symbol) AS BIGINT) AS nAllHolders,
           row_number() OVER (PARTITION BY symbol ORDER BY nHolders DESC, nHeldShares ASC NULLS LAST) AS rn
    FROM size_counts
),
mass AS (
    SELECT symbol, nHeldShares, nHolders, nAllHolders,
           CASE WHEN nAllHolders <> 0 THEN ((2000 * nHolders + nAllHolders) // (2 * nAllHolders)) / 1000 END
               AS shareOfHolders
    FROM modal WHERE rn = 1
)
SELECT m.*, p.shrout,
       CASE WHEN p.shrout <> 0 AND m.nHeldShares IS NOT NULL THEN
           sign(CAST(m.nHeldShares AS HUGEINT) * m.nHolders) * sign(p.shrout)
           * ((2000 * abs(CAST(m.nHeldShares AS HUGEINT) * m.nHolders) + abs(p.shrout)) // (2 * abs(p.shrout)))
           / 1000 END AS shareOfShares
FROM mass m LEFT JOIN (SELECT symbol, shrout FROM clean_prices WHERE date = 13980105) p ON p.symbol = m.symbol
