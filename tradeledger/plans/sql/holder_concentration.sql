final AS (
    SELECT accountId, symbol, arg_max(heldShares, date) AS held
    FROM daily_positions WHERE accountId IS NOT NULL
    GROUP BY accountId, symbol
),
positive AS (SELECT * FROM final WHERE held > 0),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY held DESC, accountId) AS rank FROM positive
)
SELECT symbol, count(*) AS n_holders, sum(held) AS held_shares,
       sum(held) FILTER (WHERE rank <= 10) AS top_shares,
       CASE WHEN sum(held) <> 0 THEN sum(held) FILTER (WHERE rank <= 10) / sum(held) END AS top_share
FROM ranked
GROUP BY symbol
