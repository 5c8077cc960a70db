"""How tables and streams treat files."""

import os
import time
from pathlib import Path

from pyspark.sql import functions as F
from tradeledger.operators.positions import month_end_portfolios, monthly_position_valuation
from tradeledger.sources.sinks import write_table
from tradeledger.streaming.trade_stream import read_trade_file_stream, run_trade_stream


class Counter:
    def __init__(self):
        self.rows = 0

    def write(self, df, batch_id):
        self.rows += df.count()


def test_stream_reads_files_older_than_those_it_has_seen(spark, data_dir, tmp_path):
    trades = spark.read.parquet(str(data_dir / "sf0.001" / "trade_ticks.parquet")).drop("file_name").limit(10)
    landing = str(tmp_path / "landing")

    def land(name, age_days):
        trades.coalesce(1).write.parquet(f"{landing}/file_name={name}")
        stamp = time.time() - age_days * 86400
        for f in Path(landing, f"file_name={name}").iterdir():
            os.utime(f, (stamp, stamp))

    schema = trades.withColumn("file_name", F.lit("")).schema
    seen = Counter()
    for name, age in (("new", 0), ("old", 30)):
        land(name, age)
        run_trade_stream(read_trade_file_stream(spark, [(landing, schema)], 5), seen, str(tmp_path / "checkpoint"))
    assert seen.rows == 20


def test_partitioned_tables_have_one_file_per_small_partition(spark, tmp_path):
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        rows = spark.range(4000).repartition(20).select("id", (F.col("id") % 12).alias("month"))
        write_table(rows, str(tmp_path / "t"), partition_by=["month"])
    finally:
        spark.conf.set(key, before)
    assert len(list((tmp_path / "t").glob("month=*/*.parquet"))) == 12
    assert spark.read.parquet(str(tmp_path / "t")).count() == 4000


def test_month_end_value_includes_untouched_holdings(spark):
    # Account 1 holds A, B and C from Esfand on and trades only A afterwards.
    monthly = spark.createDataFrame(
        [(139812, "A", 1, 13981205, 10.0), (139812, "B", 1, 13981205, 20.0), (139812, "C", 1, 13981205, 30.0),
         (139901, "A", 1, 13990110, 11.0), (139903, "A", 1, 13990303, 0.0)],
        "month int, symbol string, accountId long, date int, heldShares double")
    # B has its price twice; C has none.
    prices = spark.createDataFrame(
        [(13981220, "A", 2.0), (13990120, "A", 3.0), (13981229, "B", 5.0), (13981229, "B", 5.0), (13990301, "B", None)],
        "date int, symbol string, close_price_adjusted double")
    portfolios = month_end_portfolios(monthly, prices)
    got = {(r.month, r.symbol): (r.date, r.heldShares, r.price_date, r.value) for r in portfolios.collect()}
    assert got == {
        (139812, "A"): (13981205, 10.0, 13981220, 20.0), (139812, "B"): (13981205, 20.0, 13981229, 100.0),
        (139812, "C"): (13981205, 30.0, None, None), (139901, "A"): (13990110, 11.0, 13990120, 33.0),
        (139901, "B"): (13981205, 20.0, 13981229, 100.0), (139901, "C"): (13981205, 30.0, None, None),
        (139903, "B"): (13981205, 20.0, 13981229, 100.0), (139903, "C"): (13981205, 30.0, None, None)}
    values = {r.month: tuple(r)[1:] for r in monthly_position_valuation(portfolios).collect()}
    assert values == {139812: (1, 3, 1, 120.0), 139901: (1, 3, 1, 133.0), 139903: (1, 2, 1, 100.0)}
