SELECT ticket, file_name, date, reason
FROM (SELECT ticket, file_name, date,
             CASE WHEN symbol IS NULL THEN 'null_symbol'
                  WHEN buyerAccount IS NULL OR sellerAccount IS NULL THEN 'null_account'
                  WHEN shares IS NULL THEN 'null_shares'
                  WHEN price IS NULL THEN 'null_price'
                  WHEN shares = 0 THEN 'zero_shares'
                  WHEN date < 13980105 THEN 'before_start' END AS reason
      FROM merged) q
WHERE reason IS NOT NULL
