"""One row per trade ticket, kept up to date as trade files arrive.

All rows are stored as one Parquet table partitioned by file name. A file that is
sent or loaded again replaces its own partition, so repeating a load after a stop
counts nothing twice. The latest version of each ticket is found on reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeledger.operators.versions import merge_trade_versions
from tradeledger.plans.incremental import path_exists
from tradeledger.sources.tables import TRADE_SCHEMA


def store_trade_files(rows: DataFrame, path: str) -> None:
    """Add merged-layout trade rows to the table at ``path``; each file must come whole."""
    (rows.hint("rebalance", "file_name").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("file_name").parquet(path))


def current_versions(spark: SparkSession, path: str) -> DataFrame:
    """Each ticket's most recently sent row and how often it was sent; empty before any load."""
    schema = ", ".join(f"{name} {kind}" for name, kind in TRADE_SCHEMA)
    if not path_exists(spark, path):
        return merge_trade_versions(spark.createDataFrame([], schema))
    return merge_trade_versions(spark.read.schema(schema).parquet(path))
