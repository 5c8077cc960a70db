"""Results do not depend on ANSI mode."""

import pytest

from oracle import compare_bags
from tradeledger.plans import queries as Q


@pytest.mark.parametrize("name", ["clean_holdings", "clean_trades", "daily_positions", "holding_bucket_quarantine",
                                  "settlement_mismatch_report", "zero_value_rates"])
def test_same_with_ansi_off(spark, data_dir, name):
    root = str(data_dir / "odd")
    on = [tuple(r) for r in getattr(Q, name)(spark, root).collect()]
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        off = [tuple(r) for r in getattr(Q, name)(spark, root).collect()]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
    assert compare_bags(on, off) == []
