SELECT count(*) AS n_traders
FROM (SELECT DISTINCT accountId
      FROM (SELECT buyerAccountId AS accountId FROM trades_in_universe
            UNION ALL SELECT sellerAccountId FROM trades_in_universe) a) d
