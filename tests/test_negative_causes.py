"""Each cause of a negative balance planted once in a made-up market."""

import pytest

from tradeledger.plans import queries as Q

RIGHTS = "AAA\u062D"  # the rights offer of AAA
TRADE_SCHEMA = ("date int, ticket bigint, symbol string, buyerAccount bigint, sellerAccount bigint, "
                "buyerBroker bigint, sellerBroker bigint, buyerBrokerGroup bigint, sellerBrokerGroup bigint, "
                "shares bigint, price bigint, settlementValue bigint, file_name string")
# (date, ticket, symbol, buyer, seller, shares); account 9 is the market maker
TRADES = [
    (13980106, 1, "AAA", 9, 1, 5),       # 1 had no opening holding: sells 5
    (13980106, 2, RIGHTS, 2, 9, 5),      # 2 buys rights ...
    (13980107, 3, "AAA", 9, 2, 5),       # ... and later sells shares it converted
    (13980108, 4, "AAA", 3, 9, 5),       # 3 buys on a day without a price ...
    (13980109, 5, "AAA", 9, 3, 5),       # ... and sells on a priced day
    (13980106, 6, "BBB", 4, 9, 1),       # 4 buys at one ratio ...
    (13980107, 7, "BBB", 9, 4, 1),       # ... and sells at a ratio one ulp away
    (13980106, 8, "AAA", 9, 5, 50),      # 5 held 10 at the opening and sells 50
]
HOLDINGS = [("AAA", 13980105, 5, "10"), ("AAA", 13980105, 6, "-3"), ("AAA", 13980105, 9, "1000"),
            ("BBB", 13980105, 9, "1000"), (RIGHTS, 13980105, 9, "1000")]
PRICES = [(13980105, "AAA", 10.0, 10.0), (13980106, "AAA", 10.0, 10.0), (13980107, "AAA", 10.0, 10.0),
          (13980109, "AAA", 10.0, 10.0), (13980105, RIGHTS, 1.0, 1.0), (13980106, RIGHTS, 1.0, 1.0), (13980105, "BBB", 10.0, 10.0),
          (13980106, "BBB", 10.0, 3.0000000000000004), (13980107, "BBB", 10.0, 3.0)]


@pytest.fixture(scope="module")
def market(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("cause_market")
    trades = [(d, t, s, b, se, 1, 1, 1, 1, n, 10, None, f"trades_{d}.parquet") for d, t, s, b, se, n in TRADES]
    spark.createDataFrame(trades, TRADE_SCHEMA).write.parquet(f"{root}/trade_ticks.parquet")
    spark.createDataFrame([], TRADE_SCHEMA).write.parquet(f"{root}/trade_ticks_v1.parquet")
    holdings = [(s, d, a, q, "0", "0", "0", "0") for s, d, a, q in HOLDINGS]
    spark.createDataFrame(holdings, "SPSYMB string, SPDATE int, SPACC bigint, SPTROH string, SPBYNS string, "
                                    "SPBYNR string, SPSLNS string, SPPLGE string").write.parquet(
        f"{root}/holding_snapshot.parquet")
    spark.createDataFrame([("AAA",), ("BBB",)], "Ticker string").write.parquet(f"{root}/symbol_master.parquet")
    spark.createDataFrame([(RIGHTS, "rights")], "symbol string, kind string").write.parquet(
        f"{root}/symbol_rules.parquet")
    spark.createDataFrame([], "raw_symbol string, symbol string").write.parquet(f"{root}/symbol_aliases.parquet")
    prices = [(d, n, c, a, 1000, 10000) for d, n, c, a in PRICES]
    spark.createDataFrame(prices, "jalaliDate int, name string, close_price double, close_price_adjusted double, "
                                  "shrout bigint, MarketCap bigint").write.parquet(f"{root}/daily_prices.parquet")
    return str(root)


def test_each_cause_is_found(spark, market):
    got = {(r.accountId, r.symbol): r.cause for r in Q.negative_balance_causes(spark, market).collect()}
    assert got == {
        (1, "AAA"): "no_opening_holding",
        (2, "AAA"): "rights_conversion",
        (3, "AAA"): "missing_price",
        (4, "BBB"): "adjustment_residue",
        (5, "AAA"): "oversold_holding",
        (6, "AAA"): "negative_opening",
    }


def test_causes_cover_exactly_the_invalid_pairs(spark, market):
    causes = {(r.accountId, r.symbol) for r in Q.negative_balance_causes(spark, market).collect()}
    invalid = {(r.accountId, r.symbol) for r in Q.invalid_holdings(spark, market).collect()}
    assert causes == invalid


def test_rights_cover_the_converted_sale(spark, market):
    rows = [r.asDict() for r in Q.rights_conversion_matches(spark, market).collect()]
    assert len(rows) == 1
    r = rows[0]
    assert (r["accountId"], r["symbol"], r["rights_symbol"]) == (2, "AAA", RIGHTS)
    assert (r["first_negative_date"], r["shortfall"], r["rights_peak"], r["rights_final"], r["covered"]) == (
        13980107, 5.0, 5.0, 5.0, True)
