"""Every job on inputs with no rows: audits give NULL rates and zero counts."""

import pytest

from tradeledger.plans import queries as Q
from tradeledger.sources.tables import INPUT_TABLES


@pytest.fixture(scope="module")
def empty_market(spark, data_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("empty_market")
    for name in INPUT_TABLES:
        spark.read.parquet(str(data_dir / "sf0.001" / f"{name}.parquet")).limit(0).write.parquet(
            f"{root}/{name}.parquet")
    return str(root)


def test_audits_on_empty_input(spark, empty_market):
    p = Q.price_profile(spark, empty_market).collect()
    assert [tuple(r) for r in p] == [(None, None, 0, 0, 0)]
    assert [tuple(r) for r in Q.zero_value_rates(spark, empty_market).collect()] == [(None, None)]
    assert [tuple(r) for r in Q.account_overlap(spark, empty_market).collect()] == [(None, None)]
    assert sorted(tuple(r) for r in Q.integrity_counts(spark, empty_market).collect()) == sorted(
        (c, 0) for c in ["negative_holdings", "zero_share_legs", "zero_value_trades", "positive_cash_in",
                         "negative_cash_out"])
    assert [tuple(r) for r in Q.count_traders(spark, empty_market).collect()] == [(0,)]


@pytest.mark.parametrize("name", ["daily_positions", "monthly_positions", "trade_legs",
                                  "approx_traders_per_symbol", "negative_balance_causes",
                                  "top_accounts_by_traded_value", "latest_trade_versions", "symbol_coverage",
                                  "repaired_daily_positions",
                                   "new_entrant_cohorts",
                                  "carried_daily_balances"])
def test_tables_are_empty(spark, empty_market, name):
    assert getattr(Q, name)(spark, empty_market).count() == 0
