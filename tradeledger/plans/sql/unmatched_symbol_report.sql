trade_spellings AS (
    SELECT 'trades' AS source, symbol AS raw, count(*) AS n_rows FROM merged WHERE symbol IS NOT NULL GROUP BY symbol
),
held_spellings AS (
    SELECT 'holdings' AS source, SPSYMB AS raw, count(*) AS n_rows FROM holding_snapshot
    WHERE SPSYMB IS NOT NULL GROUP BY SPSYMB
),
cleaned AS (
    SELECT t.source, t.raw, m.clean, t.n_rows FROM trade_spellings t JOIN sym_map m ON m.raw = t.raw
    UNION ALL
    SELECT h.source, h.raw, m.clean, h.n_rows FROM held_spellings h JOIN held_sym_map m ON m.raw = h.raw
)
SELECT * FROM cleaned c WHERE NOT EXISTS (SELECT 1 FROM universe u WHERE u.symbol = c.clean)
