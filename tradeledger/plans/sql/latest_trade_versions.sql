SELECT ticket, date, symbol, buyerAccount, sellerAccount, buyerBroker, sellerBroker, buyerBrokerGroup,
       sellerBrokerGroup, shares, price, settlementValue, file_name, n_versions
FROM (
    SELECT *, count(*) OVER (PARTITION BY ticket) AS n_versions,
           row_number() OVER (PARTITION BY ticket
                              ORDER BY file_name DESC NULLS LAST, date DESC NULLS LAST, symbol DESC NULLS LAST,
                                       buyerAccount DESC NULLS LAST, sellerAccount DESC NULLS LAST,
                                       buyerBroker DESC NULLS LAST, sellerBroker DESC NULLS LAST,
                                       buyerBrokerGroup DESC NULLS LAST, sellerBrokerGroup DESC NULLS LAST,
                                       shares DESC NULLS LAST, price DESC NULLS LAST,
                                       settlementValue DESC NULLS LAST) AS rn
    FROM merged WHERE ticket IS NOT NULL
) v
WHERE rn = 1
