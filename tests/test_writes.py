"""Jobs that write tables: the full rebuild, the resumable file load and the
upsert by ticket."""

import pytest
from pyspark.sql import functions as F

from oracle import compare_bags
from tradeledger.operators.versions import merge_trade_versions
from tradeledger.plans import queries as Q
from tradeledger.plans.ledger import Ledger


def bag(df):
    return [tuple(r) for r in df.collect()]


def test_upsert_by_ticket_in_two_steps_equals_one(spark, data_dir):
    merged = Ledger(spark, str(data_dir / "odd")).merged_trades
    early = merged.filter(F.col("file_name") < "trades_14000101.parquet")
    late = merged.filter(~(F.col("file_name") < "trades_14000101.parquet"))
    stepwise = merge_trade_versions(late, merge_trade_versions(early))
    assert compare_bags(bag(stepwise), bag(merge_trade_versions(merged))) == []


def test_audit_tables_are_written_whole(spark, data_dir, tmp_path):
    from tradeledger.plans.audits import AUDIT_TABLES, write_audit_tables
    root = str(data_dir / "odd")
    counts = {r.table: r.n_rows for r in write_audit_tables(spark, root, str(tmp_path / "audit")).collect()}
    assert list(counts) == AUDIT_TABLES
    for name in AUDIT_TABLES:
        assert counts[name] == getattr(Q, name)(spark, root).count(), name


def test_stored_trade_files_count_once_however_often_they_are_loaded(spark, data_dir, tmp_path):
    from tradeledger.operators.versions import VERSION_COLUMNS
    from tradeledger.plans.versions import current_versions, store_trade_files
    path = str(tmp_path / "trades")
    assert current_versions(spark, path).columns == VERSION_COLUMNS and current_versions(spark, path).count() == 0
    merged = Ledger(spark, str(data_dir / "odd")).merged_trades
    last = merged.agg(F.max("file_name")).first()[0]
    store_trade_files(merged.filter(F.col("file_name") < last), path)
    store_trade_files(merged, path)
    store_trade_files(merged.filter(F.col("file_name") == last), path)
    assert compare_bags(bag(current_versions(spark, path)), bag(merge_trade_versions(merged))) == []
    extra = merged.filter(F.col("file_name") == last).withColumn("file_name", F.lit("trades_99990101.parquet"))
    store_trade_files(extra, path)
    assert compare_bags(bag(current_versions(spark, path)), bag(merge_trade_versions(merged.unionByName(extra)))) == []
