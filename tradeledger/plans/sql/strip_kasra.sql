raw4 AS (
    SELECT symbol AS raw FROM trade_ticks WHERE symbol IS NOT NULL
    UNION SELECT symbol FROM trade_ticks_v1 WHERE symbol IS NOT NULL
    UNION SELECT SPSYMB FROM holding_snapshot WHERE SPSYMB IS NOT NULL
    UNION SELECT Ticker FROM symbol_master WHERE Ticker IS NOT NULL
)
SELECT raw, regexp_replace(raw, '([' || chr(1583) || chr(1576) || chr(1586) || chr(1584) || chr(1588) || chr(1587) || '])' || chr(1616), '\1', 'g') AS clean FROM raw4
