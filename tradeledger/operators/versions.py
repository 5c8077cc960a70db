"""Keeping one version of each trade ticket: the most recently sent one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeledger.sources.tables import TRADE_COLUMNS

VERSION_COLUMNS = ["ticket", *[c for c in TRADE_COLUMNS if c != "ticket"], "n_versions"]
_PAYLOAD = [c for c in TRADE_COLUMNS if c not in ("ticket", "file_name")]


def _candidates(rows: DataFrame, count: F.Column) -> DataFrame:
    # file_name leads the struct, so the maximum is the latest file; equal
    # copies in that file are identical, and any remaining tie is broken by
    # the other fields, which keeps the choice deterministic on every retry.
    return rows.filter(F.col("ticket").isNotNull()).select(
        "ticket", F.struct("file_name", *_PAYLOAD).alias("v"), count.alias("n"))


def merge_trade_versions(incoming: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Upsert ``incoming`` merged trade rows into a ``current`` version table.

    One row per non-NULL ticket: the row from the greatest ``file_name``,
    all columns as sent, and ``n_versions`` = rows ever received for it. The
    merge is one grouped aggregation on the ticket, combined map-side, so a
    ticket sent many times never gathers its copies in one task.
    """
    parts = _candidates(incoming, F.lit(1).cast("bigint"))
    if current is not None:
        parts = parts.unionByName(_candidates(current, F.col("n_versions")))
    merged = parts.groupBy("ticket").agg(F.max("v").alias("v"), F.sum("n").alias("n_versions"))
    return merged.select("ticket", *[F.col(f"v.{c}").alias(c) for c in TRADE_COLUMNS if c != "ticket"],
                         "n_versions")
