negative AS (
    SELECT accountId, symbol, min(CASE WHEN heldShares < 0 THEN date END) AS first_negative_date,
           min(heldShares) AS min_held
    FROM daily_positions
    GROUP BY accountId, symbol
    HAVING count(*) FILTER (WHERE heldShares < 0) > 0
),
-- rights offers: the share's name plus U+062D
rights AS (
    SELECT accountId AS r_acc, substr(symbol, 1, length(symbol) - 1) AS r_sym, symbol AS rights_symbol,
           date AS r_date, heldShares AS r_held
    FROM daily_positions WHERE ends_with(symbol, chr(1581))
)
SELECT n.accountId, n.symbol, r.rights_symbol, n.first_negative_date, -n.min_held AS shortfall,
       max(CASE WHEN r.r_date <= n.first_negative_date THEN r.r_held END) AS rights_peak,
       arg_max(r.r_held, r.r_date) AS rights_final,
       coalesce(max(CASE WHEN r.r_date <= n.first_negative_date THEN r.r_held END) >= -n.min_held, false)
           AS covered
FROM negative n JOIN rights r ON r.r_acc IS NOT DISTINCT FROM n.accountId AND r.r_sym = n.symbol
GROUP BY n.accountId, n.symbol, r.rights_symbol, n.first_negative_date, n.min_held
