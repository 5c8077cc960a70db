"""Approximate jobs against exact brute-force answers."""

import pytest
from pyspark.sql import functions as F

from tradeledger.plans import queries as Q
from tradeledger.plans.ledger import Ledger


def _check(estimates, exact):
    assert set(estimates) == set(exact)
    for key, n in exact.items():
        if n <= 100:
            assert estimates[key] == n, key
        else:
            assert abs(estimates[key] - n) <= 0.05 * n, key


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_traders_per_symbol(spark, data_dir, folder):
    root = str(data_dir / folder)
    legs = Ledger(spark, root).legs
    exact = {r[0]: r[1] for r in legs.groupBy("symbol").agg(F.count_distinct("accountId")).collect()}
    est = {r.symbol: r.n_accounts for r in Q.approx_traders_per_symbol(spark, root).collect()}
    _check(est, exact)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_daily_active_accounts(spark, data_dir, folder):
    root = str(data_dir / folder)
    legs = Ledger(spark, root).legs
    exact = {r[0]: r[1] for r in legs.groupBy("date").agg(F.count_distinct("accountId")).collect()}
    est = {r.date: r.n_accounts for r in Q.approx_daily_active_accounts(spark, root).collect()}
    _check(est, exact)


def test_large_distinct_counts_stay_within_five_percent(spark):
    # Made-up accounts: 50,000 distinct values in one group, NULLs mixed in.
    df = spark.range(0, 200000).select(F.lit(13980105).alias("date"), F.lit("X").alias("symbol"),
                                       F.when(F.col("id") % 17 == 0, None).otherwise(F.col("id") % 50000)
                                       .alias("accountId"))
    from tradeledger.operators.activity import approx_traders_per_symbol
    n = approx_traders_per_symbol(df).first().n_accounts
    assert abs(n - 50000) <= 2500
