"""Properties of the batch that hold on any input."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from oracle import compare_bags
from tradeledger.plans import queries as Q
from tradeledger.plans.ledger import Ledger


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def ledger(spark, data_dir, request):
    return Ledger(spark, str(data_dir / request.param))


def test_two_legs_per_trade_and_cash_adds_up(ledger):
    assert ledger.legs.count() == 2 * ledger.trades_in_universe.count()
    legs = ledger.legs
    mismatched = legs.filter(F.col("settlementValue").isNotNull()
                             & (F.col("cashOut") + F.col("cashIn") != F.col("settlementValue")))
    assert mismatched.count() == 0
    assert legs.filter(F.col("settlementValue").isNull() & ((F.col("cashOut") != 0) | (F.col("cashIn") != 0))).count() == 0


def test_last_balance_is_the_sum_of_movements(ledger):
    w = Window.partitionBy("accountId", "symbol").orderBy(F.desc("date"))
    last = (ledger.daily_positions.withColumn("rn", F.row_number().over(w)).filter("rn = 1")
            .select("accountId", "symbol", "heldShares", "netCashOut", "netCashIn"))
    totals = ledger.net_movements.groupBy("accountId", "symbol").agg(
        F.sum("nHeldShares").alias("heldShares"), F.sum("cashOut").cast("decimal(38,7)").alias("netCashOut"),
        F.sum("cashIn").cast("decimal(38,7)").alias("netCashIn"))
    assert compare_bags([tuple(r) for r in last.collect()], [tuple(r) for r in totals.collect()]) == []


def test_positions_are_unique_per_key(ledger):
    keys = ledger.daily_positions.groupBy("date", "symbol", "accountId").count()
    assert keys.filter(F.col("count") > 1).count() == 0


def test_ticket_versions_do_not_depend_on_arrival_order(spark, data_dir):
    from tradeledger.operators.versions import merge_trade_versions
    merged = Ledger(spark, str(data_dir / "odd")).merged_trades
    a = merged.filter(F.col("file_name") >= "trades_14000101.parquet")
    b = merged.filter(F.col("file_name") < "trades_14000101.parquet")
    forward = merge_trade_versions(b, merge_trade_versions(a))
    assert compare_bags([tuple(r) for r in forward.collect()],
                        [tuple(r) for r in Q.latest_trade_versions(spark, str(data_dir / "odd")).collect()]) == []


def test_normalized_prices_cover_at_least_as_many_legs(spark, data_dir):
    root = str(data_dir / "odd")
    plain = Ledger(spark, root).adjusted_legs.count()
    cleaned = Ledger(spark, root, normalize_prices=True).adjusted_legs.count()
    assert cleaned >= plain > 0


def test_carried_daily_balances_match_a_brute_force_fill(spark, data_dir):
    from tradeledger.operators.positions import carried_daily_balances
    ledger = Ledger(spark, str(data_dir / "sf0.001"))
    positions = ledger.daily_positions
    calendar = positions.select("date").unionByName(ledger.prices.select("date"))
    got = {(r.date, r.symbol, r.accountId): r.heldShares
           for r in carried_daily_balances(positions, calendar).collect()}
    days = sorted({r.date for r in calendar.distinct().collect()})
    series = {}
    for r in positions.collect():
        series.setdefault((r.symbol, r.accountId), []).append((r.date, r.heldShares))
    expected = {}
    for (symbol, account), rows in series.items():
        rows.sort()
        i, current = 0, None
        for d in days:
            while i < len(rows) and rows[i][0] <= d:
                current = rows[i][1]
                i += 1
            if i > 0:
                expected[(d, symbol, account)] = current
    assert got.keys() == expected.keys()
    assert all(got[k] == expected[k] for k in expected)
