"""Writing output tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from tradeledger.session import new_work_dir


def stored(df: DataFrame, name: str, partition_by: Sequence[str] | None = None) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared checkpoint folder and read it back.

    Later steps then read finished files instead of repeating the work before them.
    """
    path = new_work_dir(df.sparkSession, name)
    write_table(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)  # an empty table may have no files


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> None:
    """Replace the table at ``path`` as a whole.

    Rows are gathered by partition before writing, so that each partition has
    about one file; a large one is still split over several tasks.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_sorted(df: DataFrame, path: str, keys: Sequence[str | Column]) -> None:
    """Replace the table at ``path`` with its rows in ``keys`` order.

    A global sort range-partitions the rows, so part files hold consecutive
    key ranges and are numbered in order; reading the files by name gives
    the rows in order. Order among equal keys is free.
    """
    write_table(df.orderBy(*keys), path)
