raw4 AS (
    SELECT symbol AS raw FROM trade_ticks WHERE symbol IS NOT NULL
    UNION SELECT symbol FROM trade_ticks_v1 WHERE symbol IS NOT NULL
    UNION SELECT SPSYMB FROM holding_snapshot WHERE SPSYMB IS NOT NULL
    UNION SELECT Ticker FROM symbol_master WHERE Ticker IS NOT NULL
),
p1 AS (SELECT raw, CASE WHEN starts_with(raw, chr(1584)) AND NOT EXISTS (SELECT 1 FROM spare s WHERE s.symbol = raw)
                       THEN substr(raw, 2) ELSE raw END AS v FROM raw4),
p2 AS (SELECT raw, CASE WHEN starts_with(v, chr(1711) || chr(1688)) THEN substr(v, 3) ELSE v END AS v FROM p1)
SELECT raw, CASE WHEN starts_with(v, chr(1688)) THEN substr(v, 2) ELSE v END AS clean FROM p2
