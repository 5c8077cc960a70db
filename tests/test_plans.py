"""Physical plan properties that matter at scale."""

import re

import pytest

from tradeledger.operators import positions as pos
from tradeledger.plans import queries as Q
from tradeledger.plans.ledger import Ledger


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["daily_positions", "clean_holdings", "trade_legs", "unmatched_symbol_report",
                                  "top_accounts_by_traded_value"])
def test_no_python_on_executors(spark, data_dir, name):
    text = plan(getattr(Q, name)(spark, str(data_dir / "sf0.001")))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_legs_read_each_trade_table_once(spark, data_dir):
    text = plan(Q.trade_legs(spark, str(data_dir / "sf0.001")))
    assert text.count("trade_ticks.parquet") == 1
    assert text.count("trade_ticks_v1.parquet") == 1
    assert "Generate inline" in text


def test_positions_need_no_range_shuffle(spark, data_dir):
    text = plan(Q.daily_positions(spark, str(data_dir / "sf0.001")))
    assert "rangepartitioning" not in text.lower()


def test_rule_lookups_are_broadcast(spark, data_dir):
    text = plan(Q.clean_trades(spark, str(data_dir / "sf0.001")))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_no_shuffle_by_symbol_when_the_universe_looks_large(spark, data_dir):
    """A busy symbol must not fill one task, whatever Spark takes the universe's size for."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(Ledger(spark, str(data_dir / "sf0.001")).trades_in_universe)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    semi = [line for line in text.splitlines() if "LeftSemi" in line]
    assert semi and all("BroadcastHashJoin" in line for line in semi)


def test_repeated_months_and_days_are_not_shuffled(spark):
    rows = [(139801, "a", 1, 13980105, 5.0), (139803, "a", 1, 13980301, 7.0)]
    monthly = spark.createDataFrame(rows, "month int, symbol string, accountId bigint, date int, heldShares double")
    prices = spark.createDataFrame([(d, "a", 10.0) for d in (13980105, 13980301)], "date int, symbol string, close_price_adjusted double")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        portfolios = plan(pos.month_end_portfolios(monthly, prices))
        balances = plan(pos.carried_daily_balances(monthly.drop("month"), prices.select("date")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" not in portfolios and "SortMergeJoin" not in balances
    assert "Join" not in balances.split("Generate explode")[0]


def test_netting_and_balances_share_one_shuffle(spark, data_dir):
    text = plan(Q.daily_positions(spark, str(data_dir / "sf0.001")))
    assert text.index("Window") < text.index("Exchange hashpartitioning(accountId") < text.index("Union")
    assert text[:text.index("Union")].count("Exchange") == 1


def test_larger_inputs_deal_movements_into_more_partitions(spark, data_dir, monkeypatch):
    """A task's memory must not grow with the inputs."""
    parts = []
    for size in (10**9, 10**10):
        monkeypatch.setattr("tradeledger.session.input_bytes", lambda *_, size=size: size)
        text = plan(Q.daily_positions(spark, str(data_dir / "sf0.001")))
        parts.append(int(re.search(r"Exchange hashpartitioning\(accountId[^)]*, (\d+)\)", text)[1]))
    assert parts[0] > 100 and abs(parts[1] / parts[0] - 10) < 0.2


def test_price_date_filter_reaches_the_scan(spark, data_dir):
    text = plan(Q.clean_prices(spark, str(data_dir / "sf0.001")))
    assert "PushedFilters: [IsNotNull(jalaliDate), GreaterThanOrEqual(jalaliDate,13000101)" in text


def test_monthly_positions_add_no_shuffle(spark, data_dir):
    root = str(data_dir / "sf0.001")
    daily = plan(Q.daily_positions(spark, root)).count("Exchange")
    monthly = plan(Q.monthly_positions(spark, root)).count("Exchange")
    assert monthly == daily


def test_top_accounts_limit_before_the_shuffle(spark, data_dir):
    text = plan(Q.top_accounts_by_traded_value(spark, str(data_dir / "sf0.001")))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_rule_tables_are_never_collected(spark, data_dir):
    text = plan(Q.daily_positions(spark, str(data_dir / "sf0.001")))
    assert "LocalTableScan" not in text
