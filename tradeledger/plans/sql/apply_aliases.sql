raw4 AS (
    SELECT symbol AS raw FROM trade_ticks WHERE symbol IS NOT NULL
    UNION SELECT symbol FROM trade_ticks_v1 WHERE symbol IS NOT NULL
    UNION SELECT SPSYMB FROM holding_snapshot WHERE SPSYMB IS NOT NULL
    UNION SELECT Ticker FROM symbol_master WHERE Ticker IS NOT NULL
)
SELECT r.raw, coalesce(a.symbol, r.raw) AS clean FROM raw4 r LEFT JOIN alias a ON a.raw_symbol = r.raw
