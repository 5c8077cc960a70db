"""Audits and summaries against rows worked out by hand. All trades are made up."""

from decimal import Decimal

import pytest

from test_worked_example import TRADE_SCHEMA, market
from tradeledger.operators import activity as act
from tradeledger.operators import quality as qa
from tradeledger.plans import queries as Q

__all__ = ["market"]

SENT = [  # date, ticket, symbol, buyer, seller, shares, price, file date
    (13980106, 1, "AAA", 1, 2, 10, 5, 13980106),
    (13980106, 1, "AAA", 1, 2, 10, 5, 13980107),
    (13980106, 1, "AAA", 1, 2, 12, 5, 13980107),
    (13980106, 2, None, 1, 2, 0, 5, 13980106),
    (13980106, 3, "AAA", 1, None, None, 5, 13980106),
    (13980106, 4, "AAA", 1, 2, None, None, 13980106),
    (13980106, 5, "AAA", 1, 2, 0, None, 13980106),
    (13980101, 6, "AAA", 1, 2, 0, 5, 13980101),
    (13980104, 7, "AAA", 1, 2, 1, 5, 13980104),
    (13980106, None, "AAA", 1, 2, 1, 5, 13980106),
    (13980106, None, "AAA", 1, 2, 1, 5, 13980106),
]


@pytest.fixture(scope="module")
def sent(spark):
    return spark.createDataFrame([(d, t, s, b, se, 1, 1, 1, 1, n, p, 1, f"trades_{f}.parquet")
                                  for d, t, s, b, se, n, p, f in SENT], TRADE_SCHEMA)


def test_repeated_late_and_unusable_trades(sent):
    assert [tuple(r) for r in qa.duplicate_ticket_report(sent).collect()] == [(1, 3, 2, 2)]
    assert [(r.ticket, r.file_date) for r in qa.late_trade_rows(sent).collect()] == [(1, 13980107)] * 2
    assert {r.ticket: r.reason for r in qa.trade_quarantine(sent, 13980105).collect()} == {
        2: "null_symbol", 3: "null_account", 4: "null_shares", 5: "null_price", 6: "zero_shares", 7: "before_start"}


def test_broker_group_flows(spark):
    trades = spark.createDataFrame(
        [(1, 1, 2, Decimal("3")), (1, 2, 1, Decimal("1.5")), (1, 1, 1, Decimal("2")), (1, 1, 3, None)],
        "date int, buyerBrokerGroup bigint, sellerBrokerGroup bigint, tradeSettlementValue decimal(36,7)")
    flows = {r.brokerGroup: (r.buy_value, r.sell_value, r.net_value)
             for r in act.broker_group_daily_flows(trades).collect()}
    assert flows == {1: (5, Decimal("3.5"), Decimal("-1.5")), 2: (Decimal("1.5"), 3, Decimal("1.5")), 3: (0, 0, 0)}


def test_monthly_cash_and_self_trades(spark, market):
    flows = {(r.month, r.accountId): (r.n_legs, r.sales, r.purchases, r.net_cash)
             for r in Q.account_monthly_cash_flows(spark, market).collect()}
    assert flows[139801, 1] == (5, Decimal("0.00104"), Decimal("-0.00081"), Decimal("0.00023"))
    assert Q.self_trades(spark, market).count() == 0


def test_unbalanced_legs_are_reported(spark):
    legs = spark.createDataFrame(
        [(1, s, n, Decimal(v)) for s, n, v in [("AAA", 5, "2"), ("AAA", -5, "-2"), ("BBB", 5, "2"), ("BBB", -4, "-2"),
                                               ("CCC", 5, "2"), ("CCC", -5, "-1.5")]],
        "date int, symbol string, nTradeShares bigint, settlementValue decimal(36,7)")
    found = {r.symbol: (r.net_shares, r.net_value) for r in qa.ledger_balance_check(legs).collect()}
    assert found == {"BBB": (1, 0), "CCC": (0, Decimal("0.5"))}


def test_merged_layouts_match_columns_by_name(spark):
    from tradeledger.sources.tables import TRADE_COLUMNS, merge_trade_files
    new = {"ticket": 1, "date": 2, "time": 90000, "symbol": "AAA", "buyerAccount": 3, "sellerAccount": 4, "buyerBroker": 5,
           "sellerBroker": 6, "buyerBrokerGroup": 7, "sellerBrokerGroup": 8, "shares": 2**40, "price": 10,
           "settlementValue": None, "file_name": "b"}
    old = {**dict(reversed(new.items())), "shares": 9, "settlementValue": 90, "file_name": "a", "board": "N"}
    frames = [spark.createDataFrame([tuple(row.values())] * 2, ", ".join(
        f"{c} {'string' if c in ('symbol', 'file_name', 'board') else kind}" for c in row))
        for row, kind in ((new, "bigint"), (old, "int"))]
    merged = merge_trade_files(frames)
    assert merged.columns == TRADE_COLUMNS and dict(merged.dtypes)["shares"] == "bigint"
    assert sorted(tuple(r) for r in merged.select("file_name", "shares", "settlementValue", "buyerAccount", "sellerBroker")
                  .collect()) == [("a", 9, 90, 3, 6)] * 2 + [("b", 2**40, None, 3, 6)] * 2


def test_symbol_coverage_of_every_combination(spark):
    traded, held, priced = (spark.createDataFrame([(s or None,) for s in names], "symbol string")
                            for names in (["t", "th", "tp", "thp", "t", ""], ["h", "th", "hp", "thp"], ["p", "tp", "hp", "thp", ""]))
    found = {r.symbol: (r.trade, r.portfolio, r.price) for r in qa.symbol_coverage(traded, held, priced).collect()}
    assert found == {s: tuple(1 if c in s else None for c in "thp") for s in ("t", "h", "p", "th", "tp", "hp", "thp")}


def test_zero_rates_and_integrity_counts(spark):
    rows = [(0, "0"), (0, "5"), (None, "0"), (3, None), (3, "1"), (3, "1"), (3, "1")]
    trades = spark.createDataFrame([(n, v and Decimal(v)) for n, v in rows],
                                   "nTradeShares bigint, tradeSettlementValue decimal(36,7)")
    assert tuple(qa.zero_value_rates(trades).first()) == (0.28571, 0.28571)
    holdings = spark.createDataFrame([(-1,), (0,), (None,), (-5,)], "nHeldShares bigint")
    legs = spark.createDataFrame([(0, 1, 2), (0, -1, -1), (None, -1, -1), (4, -1, 0)],
                                 "nTradeShares bigint, cashOut int, cashIn int")
    assert {r.check: r.n for r in qa.integrity_counts(holdings, trades, legs).collect()} == {
        "negative_holdings": 2, "zero_share_legs": 2, "zero_value_trades": 2, "positive_cash_in": 1, "negative_cash_out": 3}


@pytest.fixture(scope="module")
def market_with_odd_trades(spark, data_dir, tmp_path_factory):
    """A made-up market in which an account trades with itself and one symbol has two spellings."""
    root = tmp_path_factory.mktemp("odd_trades")
    for name in ("trade_ticks_v1", "holding_snapshot", "symbol_rules", "symbol_aliases"):
        spark.read.parquet(str(data_dir / "sf0.001" / f"{name}.parquet")).limit(0).write.parquet(f"{root}/{name}.parquet")
    parties = [(7, 7, "کA"), (7, 7, "کA"), (None, None, "کA"), (1, 2, "كA"), (3, 3, "BBB"), (4, 4, None)]
    spark.createDataFrame([(13980106 + 100 * (i > 2), i, s, b, a, 1, 1, 1, 1, 10 + i, 5, 50, "trades_13980106.parquet")
                           for i, (b, a, s) in enumerate(parties)], TRADE_SCHEMA).write.parquet(f"{root}/trade_ticks.parquet")
    spark.createDataFrame([("کA",)], "Ticker string").write.parquet(f"{root}/symbol_master.parquet")
    spark.createDataFrame([(d, "کA", 5.0, 5.0, 1, 1) for d in (13980106, 13980206)],
                          "jalaliDate int, name string, close_price double, close_price_adjusted double, shrout bigint, "
                          "MarketCap bigint").write.parquet(f"{root}/daily_prices.parquet")
    return str(root)
