gross AS (
    SELECT CAST(date // 100 AS INTEGER) AS month, accountId,
           CAST(sum(abs(settlementValue)) AS DECIMAL(38, 7)) AS gross
    FROM trade_legs WHERE accountId IS NOT NULL GROUP BY 1, 2
)
SELECT month, CAST(rank AS INTEGER) AS rank, accountId, gross
FROM (SELECT *, row_number() OVER (PARTITION BY month ORDER BY gross DESC NULLS LAST, accountId) AS rank
      FROM gross) g
WHERE rank <= 10
