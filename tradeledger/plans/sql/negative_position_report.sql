SELECT accountId, symbol,
       min(CASE WHEN heldShares < 0 THEN date END) AS first_negative_date,
       min(heldShares) AS min_held,
       count(*) FILTER (WHERE heldShares < 0) AS n_negative_days,
       arg_max(heldShares, date) AS last_held
FROM daily_positions
GROUP BY accountId, symbol
HAVING count(*) FILTER (WHERE heldShares < 0) > 0
