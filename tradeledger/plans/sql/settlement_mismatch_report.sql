SELECT ticket, file_name, settlementValue, shares * price AS expected,
       settlementValue - shares * price AS diff
FROM merged
WHERE settlementValue IS NOT NULL AND settlementValue <> 0 AND shares IS NOT NULL AND price IS NOT NULL
  AND settlementValue <> shares * price
