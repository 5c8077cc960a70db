"""A hand-worked market of four securities, eight trades and seven holding
rows, with every result derived by hand. The tickers and accounts are made up
for the test."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tradeledger.operators import positions as pos
from tradeledger.operators import trades as tr
from tradeledger.plans import queries as Q
from tradeledger.plans.ledger import Ledger

TRADE_SCHEMA = ("date int, ticket bigint, symbol string, buyerAccount bigint, sellerAccount bigint, "
                "buyerBroker bigint, sellerBroker bigint, buyerBrokerGroup bigint, sellerBrokerGroup bigint, "
                "shares bigint, price bigint, settlementValue bigint, file_name string")

TRADES = [  # date, ticket, symbol, buyer, seller, buyer broker, seller broker, shares, price, value
    (13980106, 1, "AAA", 3, 1, 10, 20, 10, 1000, 10000),
    (13980106, 2, "AAA", 3, 1, 10, 20, 10, 1000, None),
    (13980231, 3, "AAA", 2, 3, 20, 10, 30, 500, 0),
    (13980106, 4, "BBB", 1, 2, 20, 20, 5, 200, 1000),
    (13980107, 5, "BBB", 2, 1, 20, 20, 2, 200, 400),
    (13980108, 6, "AAA", 1, 2, 20, 20, 7, 1000, 7000),
    (13980106, 7, "CCC", 1, 2, 20, 20, 1, 100, 100),
    (13980106, 8, "BAD", 1, 2, 20, 20, 1, 100, 100),
]
HOLDINGS = [
    ("AAA", 13980105, 1, "60", "10", "10", "10", "10"),
    ("AAA", 13980105, 1, "100", "0", "0", "0", "0"),
    ("AAA", 13980105, 2, "100", "0", "0", "0", "0"),
    ("AAA", 13980105, 4, "30", "0", "0", "0", "0"),
    ("AAA", 13980105, 4, "20", "0", "0", "0", "0"),
    ("BBB", 13980105, 2, "40", None, "0", "0", "0"),
    ("BAD", 13980105, 1, "5", "0", "0", "0", "0"),
]
PRICES = [
    (13980105, "AAA", 1000.0, 500.0), (13980106, "AAA", 1000.0, 500.0), (13980231, "AAA", 500.0, 500.0),
    (13980105, "BBB", 0.0, 200.0), (13980106, "BBB", 200.0, 200.0), (13980107, "BBB", 0.0, 200.0),
    (14010101, "AAA", 600.0, 600.0),
]
EXPECTED_POSITIONS = {
    (13980105, "AAA", 1): (200, "0", "0"),
    (13980106, "AAA", 1): (180, "0.001", "0"),
    (13980106, "BBB", 1): (5, "0", "-0.0001"),
    (13980107, "BBB", 1): (5, "0.00004", "-0.0001"),
    (13980105, "AAA", 2): (200, "0", "0"),
    (13980231, "AAA", 2): (230, "0", "-0.0015"),
    (13980105, "BBB", 2): (1, "0", "0"),
    (13980106, "BBB", 2): (-4, "0.0001", "0"),
    (13980107, "BBB", 2): (-4, "0.0001", "-0.00004"),
    (13980106, "AAA", 3): (20, "0", "-0.001"),
    (13980231, "AAA", 3): (-10, "0.0015", "-0.001"),
    (13980105, "AAA", 4): (100, "0", "0"),
}


@pytest.fixture(scope="module")
def market(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("worked_market")
    trades = [(d, t, s, b, se, bb, sb, 1, 1, n, p, v, f"trades_{d}.parquet")
              for d, t, s, b, se, bb, sb, n, p, v in TRADES]
    spark.createDataFrame(trades, TRADE_SCHEMA).write.parquet(f"{root}/trade_ticks.parquet")
    spark.createDataFrame([], TRADE_SCHEMA).write.parquet(f"{root}/trade_ticks_v1.parquet")
    spark.createDataFrame(HOLDINGS, "SPSYMB string, SPDATE int, SPACC bigint, SPTROH string, SPBYNS string, "
                                    "SPBYNR string, SPSLNS string, SPPLGE string").write.parquet(
        f"{root}/holding_snapshot.parquet")
    spark.createDataFrame([("AAA",), ("BBB",), ("CCC",), ("BAD",)], "Ticker string").write.parquet(
        f"{root}/symbol_master.parquet")
    spark.createDataFrame([("ETF1", "etf"), ("BAD", "deny")], "symbol string, kind string").write.parquet(
        f"{root}/symbol_rules.parquet")
    spark.createDataFrame([], "raw_symbol string, symbol string").write.parquet(f"{root}/symbol_aliases.parquet")
    prices = [(d, n, c, a, 1000, int(1000 * c)) for d, n, c, a in PRICES]
    spark.createDataFrame(prices, "jalaliDate int, name string, close_price double, close_price_adjusted double, "
                                  "shrout bigint, MarketCap bigint").write.parquet(f"{root}/daily_prices.parquet")
    return str(root)


def test_daily_positions(spark, market):
    rows = Q.daily_positions(spark, market).collect()
    got = {(r.date, r.symbol, r.accountId): (r.heldShares, r.netCashOut, r.netCashIn) for r in rows}
    assert set(got) == set(EXPECTED_POSITIONS)
    for key, (held, out, cash_in) in EXPECTED_POSITIONS.items():
        assert got[key][0] == pytest.approx(held)
        assert got[key][1] == Decimal(out) and got[key][2] == Decimal(cash_in)


def test_stage_counts(spark, market):
    counts = {r.stage: r.n_rows for r in Q.stage_row_counts(spark, market).collect()}
    assert counts["raw_trades"] == 8
    assert counts["cleaned_trades"] == 7
    assert counts["trades_in_universe"] == 6
    assert counts["legs"] == 12
    assert counts["adjusted_legs"] == 8
    assert counts["universe"] == 4


def test_invalid_and_unpriced(spark, market):
    assert {(r.accountId, r.symbol) for r in Q.invalid_holdings(spark, market).collect()} == {(2, "BBB"), (3, "AAA")}
    assert [r.symbol for r in Q.unpriced_symbols(spark, market).collect()] == ["CCC"]


def test_price_profile_and_accounts(spark, market):
    p = Q.price_profile(spark, market).first()
    assert (p.min_date, p.max_date, p.n_symbols, p.n_first, p.n_last) == (13980105, 13980231, 2, 2, 1)
    assert Q.count_traders(spark, market).first().n_traders == 3
    o = Q.account_overlap(spark, market).first()
    assert (o.pct_traders_without_holding, o.pct_holders_never_trading) == (33.33, 33.33)


def test_monthly_positions_and_brokers(spark, market):
    assert Q.monthly_positions(spark, market).count() == 8
    brokers = Q.broker_positions(spark, market).filter(F.col("symbol") == "AAA")
    last = {r.broker: r.heldShares for r in brokers.orderBy("date").collect()}
    assert last == {10: pytest.approx(-10), 20: pytest.approx(10)}


def test_keep_unpriced_counts_cash_of_unpriced_legs(spark, market):
    kept = {(r.date, r.symbol, r.accountId): r for r in Q.daily_positions_keep_unpriced(spark, market).collect()}
    bought = kept[(13980108, "AAA", 1)]
    assert bought.heldShares == pytest.approx(187) and bought.netCashIn == Decimal("-0.0007")
    assert kept[(13980106, "CCC", 2)].heldShares == pytest.approx(-1)


def test_legs_balance_and_cash_signs(spark, market):
    ledger = Ledger(spark, market)
    legs = ledger.legs
    assert legs.count() == 2 * ledger.trades_in_universe.count()
    assert pos.daily_trade_flows(legs).agg(F.sum("nTradeShares")).first()[0] == 0
    assert legs.filter((F.col("cashIn") > 0) | (F.col("cashOut") < 0)).count() == 0
    assert tr.trade_legs(ledger.trades_in_universe.limit(0)).count() == 0


def test_negative_balance_causes(spark, market):
    causes = {(r.accountId, r.symbol): r.cause for r in Q.negative_balance_causes(spark, market).collect()}
    assert causes == {(2, "BBB"): "oversold_holding", (3, "AAA"): "no_opening_holding"}


def test_options(spark, market):
    ledger = Ledger(spark, market)
    from tradeledger.operators import holdings as hold
    from tradeledger.operators.universe import build_universe
    assert tr.clean_trades(ledger.merged_trades, ledger.rules, keep_ticket=True).count() == 8
    raw = ledger.inputs.holding_snapshot
    lots = {(r.accountId, r.symbol): r.nHeldShares for r in hold.clean_holdings(raw, ledger.rules).collect()}
    kept = {(r.accountId, r.symbol): r.nHeldShares
            for r in hold.clean_holdings(raw, ledger.rules, dedupe_lots=False, null_bucket=0).collect()}
    assert (lots[(1, "AAA")], lots[(2, "BBB")]) == (100, None)
    assert (kept[(1, "AAA")], kept[(2, "BBB")]) == (200, 40)
    unknown = pos.adjust_holdings(ledger.holdings_in_universe, ledger.ratios, null_quantity=None)
    assert unknown.filter((F.col("accountId") == 2) & (F.col("symbol") == "BBB")).first().nHeldShares is None
    assert {r.symbol for r in build_universe(ledger.inputs.symbol_master, ledger.rules, normalize_lists=True)
            .collect()} == {"AAA", "BBB", "CCC", "ETF1"}


def test_sorted_ledger_export(spark, market, tmp_path):
    import glob
    from tradeledger.sources.sinks import write_sorted
    out = str(tmp_path / "ledger")
    write_sorted(Q.trade_legs(spark, market), out, [F.asc_nulls_first("date"), F.asc_nulls_first("accountId")])
    rows = []
    for f in sorted(glob.glob(f"{out}/part-*.parquet")):
        rows += [(r.date, r.accountId) for r in spark.read.parquet(f).collect()]
    assert rows == sorted(rows, key=lambda k: (k[0], -1 if k[1] is None else k[1]))
    assert len(rows) == 12
