versions AS (
    SELECT ticket, count(*) AS n_versions
    FROM (SELECT DISTINCT ticket, date, symbol, buyerAccount, sellerAccount, buyerBroker, sellerBroker,
                 buyerBrokerGroup, sellerBrokerGroup, shares, price, settlementValue
          FROM merged WHERE ticket IS NOT NULL) v
    GROUP BY ticket
)
SELECT m.ticket, count(*) AS n_rows, count(DISTINCT m.file_name) AS n_files, any_value(v.n_versions) AS n_versions
FROM merged m JOIN versions v ON v.ticket = m.ticket
GROUP BY m.ticket HAVING count(*) > 1
