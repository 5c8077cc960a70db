raw4 AS (
    SELECT symbol AS raw FROM trade_ticks WHERE symbol IS NOT NULL
    UNION SELECT symbol FROM trade_ticks_v1 WHERE symbol IS NOT NULL
    UNION SELECT SPSYMB FROM holding_snapshot WHERE SPSYMB IS NOT NULL
    UNION SELECT Ticker FROM symbol_master WHERE Ticker IS NOT NULL
)
SELECT raw, translate(raw, chr(1603) || chr(1609) || chr(1610), chr(1705) || chr(1740) || chr(1740)) AS clean FROM raw4
