traders AS (
    SELECT DISTINCT accountId FROM (SELECT buyerAccountId AS accountId FROM trades_in_universe
                                    UNION ALL SELECT sellerAccountId FROM trades_in_universe) a
),
holders AS (SELECT DISTINCT accountId FROM holdings_in_universe)
SELECT coalesce(t.accountId, h.accountId) AS accountId,
       CASE WHEN t.present = 1 THEN 1 ELSE 0 END AS trade,
       CASE WHEN h.present = 1 THEN 1 ELSE 0 END AS portfolio
FROM (SELECT accountId, 1 AS present FROM traders) t
FULL JOIN (SELECT accountId, 1 AS present FROM holders) h ON h.accountId = t.accountId
