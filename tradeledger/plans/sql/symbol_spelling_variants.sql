spellings AS (
    SELECT symbol AS raw, count(*) AS n_rows FROM merged WHERE symbol IS NOT NULL GROUP BY symbol
)
SELECT m.clean, s.raw, s.n_rows, count(*) OVER (PARTITION BY m.clean) AS n_variants
FROM spellings s JOIN sym_map m ON m.raw = s.raw
