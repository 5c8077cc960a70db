SELECT ticket, file_name,
       CASE WHEN settlementValue IS NULL OR settlementValue = 0 THEN shares * price ELSE settlementValue END
           AS settlementValue,
       settlementValue IS NULL OR settlementValue = 0 AS imputed
FROM merged
