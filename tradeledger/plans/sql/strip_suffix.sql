held_norm AS (
    SELECT DISTINCT m.clean AS raw FROM holding_snapshot h JOIN sym_map m ON m.raw = h.SPSYMB
),
held_stem AS (
    SELECT raw, CASE WHEN ends_with(raw, chr(1580)) THEN substr(raw, 1, length(raw) - 1) ELSE raw END AS stem
    FROM held_norm
)
SELECT s.raw, coalesce(p.name, s.stem) AS clean FROM held_stem s LEFT JOIN protect p ON p.stem = s.stem
