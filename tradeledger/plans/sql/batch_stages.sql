-- Every stage of the portfolio batch written as plain SQL common table
-- expressions over the input tables. It states what each job returns in a
-- second, independent form: symbols are cleaned through a dictionary of
-- distinct spellings instead of per row. Characters are given with chr()
-- and their code points.
merged AS (
    SELECT CAST(date AS INTEGER) AS date, CAST(ticket AS BIGINT) AS ticket, symbol,
           CAST(buyerAccount AS BIGINT) AS buyerAccount, CAST(sellerAccount AS BIGINT) AS sellerAccount,
           CAST(buyerBroker AS BIGINT) AS buyerBroker, CAST(sellerBroker AS BIGINT) AS sellerBroker,
           CAST(buyerBrokerGroup AS BIGINT) AS buyerBrokerGroup, CAST(sellerBrokerGroup AS BIGINT) AS sellerBrokerGroup,
           CAST(shares AS BIGINT) AS shares, CAST(price AS BIGINT) AS price,
           CAST(settlementValue AS BIGINT) AS settlementValue, file_name
    FROM trade_ticks
    UNION ALL
    SELECT CAST(date AS INTEGER), CAST(ticket AS BIGINT), symbol,
           CAST(buyerAccount AS BIGINT), CAST(sellerAccount AS BIGINT),
           CAST(buyerBroker AS BIGINT), CAST(sellerBroker AS BIGINT),
           CAST(buyerBrokerGroup AS BIGINT), CAST(sellerBrokerGroup AS BIGINT),
           CAST(shares AS BIGINT), CAST(price AS BIGINT),
           CAST(settlementValue AS BIGINT), file_name
    FROM trade_ticks_v1
),
spare AS (SELECT DISTINCT symbol FROM symbol_rules WHERE kind = 'spare' AND symbol IS NOT NULL),
alias AS (
    SELECT raw_symbol, min(symbol) AS symbol FROM symbol_aliases
    WHERE raw_symbol IS NOT NULL AND symbol IS NOT NULL GROUP BY raw_symbol
),
protect AS (
    SELECT substr(symbol, 1, length(symbol) - 1) AS stem, min(symbol) AS name
    FROM (SELECT DISTINCT symbol FROM symbol_rules WHERE kind = 'protect' AND symbol IS NOT NULL) p
    GROUP BY 1
),
raw_spellings AS (
    SELECT symbol AS raw FROM merged WHERE symbol IS NOT NULL
    UNION SELECT SPSYMB FROM holding_snapshot WHERE SPSYMB IS NOT NULL
    UNION SELECT Ticker FROM symbol_master WHERE Ticker IS NOT NULL
    UNION SELECT name FROM daily_prices WHERE name IS NOT NULL
),
-- fold: U+0643 -> U+06A9, U+0649 and U+064A -> U+06CC;
-- kasra U+0650 dropped after U+062F U+0628 U+0632 U+0630 U+0634 U+0633
sym_folded AS (
    SELECT raw,
           regexp_replace(
               translate(raw, chr(1603) || chr(1609) || chr(1610), chr(1705) || chr(1740) || chr(1740)),
               '([' || chr(1583) || chr(1576) || chr(1586) || chr(1584) || chr(1588) || chr(1587) || '])' || chr(1616),
               '\1', 'g') AS v
    FROM raw_spellings
),
-- prefixes: U+0630 unless the spared name, then U+06AF U+0698, then U+0698
sym_thal AS (
    SELECT raw, CASE WHEN starts_with(v, chr(1584)) AND NOT EXISTS (SELECT 1 FROM spare s WHERE s.symbol = v)
                     THEN substr(v, 2) ELSE v END AS v
    FROM sym_folded
),
sym_gaf_jeh AS (
    SELECT raw, CASE WHEN starts_with(v, chr(1711) || chr(1688)) THEN substr(v, 3) ELSE v END AS v FROM sym_thal
),
sym_jeh AS (
    SELECT raw, CASE WHEN starts_with(v, chr(1688)) THEN substr(v, 2) ELSE v END AS v FROM sym_gaf_jeh
),
sym_map AS (
    SELECT j.raw, coalesce(a.symbol, j.v) AS clean FROM sym_jeh j LEFT JOIN alias a ON a.raw_symbol = j.v
),
-- spare trailing U+062C dropped unless the stem belongs to a protected name
held_sym_map AS (
    SELECT m.raw, coalesce(p.name, m.stem) AS clean
    FROM (SELECT raw, CASE WHEN ends_with(clean, chr(1580)) THEN substr(clean, 1, length(clean) - 1)
                           ELSE clean END AS stem
          FROM sym_map) m
    LEFT JOIN protect p ON p.stem = m.stem
),
projected_trades AS (
    SELECT DISTINCT date, symbol, buyerAccount AS buyerAccountId, sellerAccount AS sellerAccountId,
           shares AS nTradeShares, price AS tradePrice,
           CAST(CAST(CASE WHEN settlementValue IS NULL OR settlementValue = 0 THEN shares * price
                          ELSE settlementValue END AS DECIMAL(20, 0)) * CAST(0.0000001 AS DECIMAL(7, 7))
                AS DECIMAL(36, 7)) AS tradeSettlementValue,
           buyerBroker, sellerBroker, buyerBrokerGroup, sellerBrokerGroup
    FROM merged
),
clean_trades AS (
    SELECT t.date, m.clean AS symbol, t.buyerAccountId, t.sellerAccountId, t.nTradeShares, t.tradePrice,
           t.tradeSettlementValue, t.buyerBroker, t.sellerBroker, t.buyerBrokerGroup, t.sellerBrokerGroup
    FROM projected_trades t LEFT JOIN sym_map m ON m.raw = t.symbol
),
universe AS (
    SELECT DISTINCT symbol FROM (
        SELECT m.clean AS symbol FROM symbol_master s JOIN sym_map m ON m.raw = s.Ticker
        UNION ALL
        SELECT symbol FROM symbol_rules WHERE kind IN ('etf', 'rights', 'manual')
    ) u
    WHERE symbol IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM symbol_rules d WHERE d.kind = 'deny' AND d.symbol = u.symbol)
),
trades_in_universe AS (
    SELECT * FROM clean_trades t WHERE EXISTS (SELECT 1 FROM universe u WHERE u.symbol = t.symbol)
),
trade_legs AS (
    SELECT date, symbol, accountId, nTradeShares, settlementValue,
           CAST(CASE WHEN settlementValue > 0 THEN settlementValue ELSE 0 END AS DECIMAL(36, 7)) AS cashOut,
           CAST(CASE WHEN settlementValue < 0 THEN settlementValue ELSE 0 END AS DECIMAL(36, 7)) AS cashIn
    FROM (
        SELECT date, symbol, buyerAccountId AS accountId, nTradeShares, -tradeSettlementValue AS settlementValue
        FROM trades_in_universe
        UNION ALL
        SELECT date, symbol, sellerAccountId, -nTradeShares, tradeSettlementValue FROM trades_in_universe
    ) l
),
parsed_buckets AS (
    SELECT SPSYMB, SPDATE, SPACC,
           TRY_CAST(CAST(b1 AS HUGEINT) + b2 + b3 + b4 + b5 AS BIGINT) AS SPTROH
    FROM (
        SELECT SPSYMB, SPDATE, SPACC,
               CASE WHEN regexp_full_match(regexp_replace(SPTROH, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
                    THEN TRY_CAST(regexp_replace(SPTROH, '^\s+|\s+$', '', 'g') AS BIGINT) END AS b1,
               CASE WHEN regexp_full_match(regexp_replace(SPBYNS, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
                    THEN TRY_CAST(regexp_replace(SPBYNS, '^\s+|\s+$', '', 'g') AS BIGINT) END AS b2,
               CASE WHEN regexp_full_match(regexp_replace(SPBYNR, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
                    THEN TRY_CAST(regexp_replace(SPBYNR, '^\s+|\s+$', '', 'g') AS BIGINT) END AS b3,
               CASE WHEN regexp_full_match(regexp_replace(SPSLNS, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
                    THEN TRY_CAST(regexp_replace(SPSLNS, '^\s+|\s+$', '', 'g') AS BIGINT) END AS b4,
               CASE WHEN regexp_full_match(regexp_replace(SPPLGE, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
                    THEN TRY_CAST(regexp_replace(SPPLGE, '^\s+|\s+$', '', 'g') AS BIGINT) END AS b5
        FROM holding_snapshot
    ) b
),
holding_totals AS (SELECT DISTINCT SPSYMB, SPDATE, SPACC, SPTROH FROM parsed_buckets),
clean_holdings AS (
    SELECT accountId, date, symbol, CAST(sum(nHeldShares) AS BIGINT) AS nHeldShares
    FROM (
        SELECT DISTINCT h.SPDATE AS date, m.clean AS symbol, h.SPACC AS accountId, h.SPTROH AS nHeldShares
        FROM holding_totals h LEFT JOIN held_sym_map m ON m.raw = h.SPSYMB
    ) d
    GROUP BY accountId, date, symbol
),
holdings_in_universe AS (
    SELECT * FROM clean_holdings h WHERE EXISTS (SELECT 1 FROM universe u WHERE u.symbol = h.symbol)
),
clean_prices AS (
    SELECT DISTINCT jalaliDate AS date, name AS symbol, close_price, close_price_adjusted, shrout,
           MarketCap / 10000000 AS mktcap
    FROM daily_prices WHERE jalaliDate BETWEEN 13000101 AND 14001230
),
adjustment_ratios AS (
    SELECT date, symbol,
           CASE WHEN close_price <> 0 THEN close_price_adjusted / close_price END AS ratio
    FROM clean_prices
),
adjusted_holdings AS (
    SELECT h.date, h.symbol, h.accountId,
           CASE WHEN coalesce(r.ratio, 1) <> 0
                THEN CAST(coalesce(h.nHeldShares, 1) AS DOUBLE) / coalesce(r.ratio, 1) END AS nHeldShares
    FROM holdings_in_universe h JOIN adjustment_ratios r ON r.date = h.date AND r.symbol = h.symbol
),
adjusted_legs AS (
    SELECT l.date, l.symbol, l.accountId,
           CASE WHEN r.ratio <> 0 THEN CAST(l.nTradeShares AS DOUBLE) / r.ratio END AS nTradeShares,
           l.settlementValue, l.cashOut, l.cashIn
    FROM trade_legs l JOIN adjustment_ratios r ON r.date = l.date AND r.symbol = l.symbol
),
movements AS (
    SELECT date, symbol, accountId, nHeldShares,
           CAST(0 AS DECIMAL(36, 7)) AS cashOut, CAST(0 AS DECIMAL(36, 7)) AS cashIn
    FROM adjusted_holdings
    UNION ALL
    SELECT date, symbol, accountId, nTradeShares, cashOut, cashIn FROM adjusted_legs
),
net_movements AS (
    SELECT date, symbol, accountId, sum(nHeldShares) AS nHeldShares,
           CAST(sum(cashOut) AS DECIMAL(38, 7)) AS cashOut, CAST(sum(cashIn) AS DECIMAL(38, 7)) AS cashIn
    FROM movements GROUP BY date, symbol, accountId
),
daily_positions AS (
    SELECT date, symbol, accountId,
           sum(nHeldShares) OVER w AS heldShares,
           CAST(sum(cashOut) OVER w AS DECIMAL(38, 7)) AS netCashOut,
           CAST(sum(cashIn) OVER w AS DECIMAL(38, 7)) AS netCashIn
    FROM net_movements
    WINDOW w AS (PARTITION BY accountId, symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
invalid_holdings AS (
    SELECT DISTINCT accountId, symbol, 1 AS invalidHolding FROM daily_positions WHERE heldShares < 0
),
month_last AS (
    SELECT CAST(date // 100 AS INTEGER) AS active, date, symbol, accountId, heldShares,
           lead(date // 100) OVER (PARTITION BY symbol, accountId ORDER BY date) AS next_month
    FROM daily_positions
),
months AS (SELECT DISTINCT CAST(date // 100 AS INTEGER) AS month FROM daily_positions),
closes AS (
    SELECT symbol, date, max(close_price_adjusted) AS close FROM clean_prices
    WHERE close_price_adjusted IS NOT NULL GROUP BY symbol, date
),
month_close AS (
    SELECT m.month, c.symbol, max(c.date) AS price_date, arg_max(c.close, c.date) AS close
    FROM months m JOIN closes c ON c.date // 100 <= m.month GROUP BY m.month, c.symbol
),
month_end_portfolios AS (
    SELECT m.month, p.symbol, p.accountId, p.date, round(p.heldShares, 3) AS heldShares,
           c.price_date, c.close AS close_price_adjusted, round(p.heldShares, 3) * c.close AS value
    FROM month_last p JOIN months m ON m.month >= p.active AND (p.next_month IS NULL OR m.month < p.next_month)
    LEFT JOIN month_close c ON c.month = m.month AND c.symbol = p.symbol
    WHERE round(p.heldShares, 3) <> 0
),
repaired_daily_positions AS (
    SELECT date, symbol, accountId, round(received, 3) AS receivedShares,
           round(heldShares + received, 3) AS heldShares, netCashOut, netCashIn
    FROM (
        SELECT *, greatest(-coalesce(min(heldShares) OVER (
                   PARTITION BY accountId, symbol ORDER BY date), 0), 0) AS received
        FROM daily_positions
    ) r
)
