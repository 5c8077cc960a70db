"""The command line writes a named job as a table."""

import pytest

from tradeledger.__main__ import main
from tradeledger.plans.queries import latest_trade_versions
from tradeledger.plans.versions import current_versions
from tradeledger.session import RECOMMENDED_CONF


@pytest.fixture
def settings(spark):
    """Puts back the session settings that the command line changes."""
    before = {k: spark.conf.get(k, None) for k in [*RECOMMENDED_CONF, "spark.sql.shuffle.partitions"]}
    yield
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_versions_command_upserts_by_ticket(spark, data_dir, tmp_path, settings):
    inputs, out = str(data_dir / "sf0.001"), str(tmp_path / "versions")
    assert main(["versions", inputs, out]) == 0
    assert current_versions(spark, out).count() == latest_trade_versions(spark, inputs).count() > 0


def test_shuffle_partitions_grow_with_the_input(spark, data_dir):
    from tradeledger.session import shuffle_partitions_for
    small = shuffle_partitions_for(spark, str(data_dir / "sf0.001"), minimum=1)
    large = shuffle_partitions_for(spark, str(data_dir / "sf0.1"), minimum=1)
    assert 1 <= small <= large
    assert shuffle_partitions_for(spark, str(data_dir / "sf0.001")) == 200
