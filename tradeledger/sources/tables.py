"""Reading the market's input tables and merging trade file layouts."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The merged trade schema: column name and Spark type, in output order.
TRADE_SCHEMA: list[tuple[str, str]] = [
    ("date", "int"),
    ("ticket", "bigint"),
    ("symbol", "string"),
    ("buyerAccount", "bigint"),
    ("sellerAccount", "bigint"),
    ("buyerBroker", "bigint"),
    ("sellerBroker", "bigint"),
    ("buyerBrokerGroup", "bigint"),
    ("sellerBrokerGroup", "bigint"),
    ("shares", "bigint"),
    ("price", "bigint"),
    ("settlementValue", "bigint"),
    ("file_name", "string"),
]
TRADE_COLUMNS = [name for name, _ in TRADE_SCHEMA]

HOLDING_BUCKETS = ["SPTROH", "SPBYNS", "SPBYNR", "SPSLNS", "SPPLGE"]
HOLDING_COLUMNS = ["SPSYMB", "SPDATE", "SPACC", *HOLDING_BUCKETS]
PRICE_COLUMNS = ["jalaliDate", "name", "close_price", "close_price_adjusted", "shrout", "MarketCap"]

INPUT_TABLES = (
    "trade_ticks",
    "trade_ticks_v1",
    "holding_snapshot",
    "symbol_master",
    "symbol_rules",
    "symbol_aliases",
    "daily_prices",
)

REQUIRED_COLUMNS: dict[str, list[str]] = {
    "trade_ticks": TRADE_COLUMNS,
    "trade_ticks_v1": TRADE_COLUMNS,
    "holding_snapshot": HOLDING_COLUMNS,
    "symbol_master": ["Ticker"],
    "symbol_rules": ["symbol", "kind"],
    "symbol_aliases": ["raw_symbol", "symbol"],
    "daily_prices": PRICE_COLUMNS,
}


class MissingColumnsError(ValueError):
    """An input lacks columns that a job needs."""


def require_columns(df: DataFrame, columns: Iterable[str], name: str) -> DataFrame:
    """Return ``df`` unchanged, or raise if any of ``columns`` is absent."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise MissingColumnsError(f"{name} lacks required columns {missing}; has {sorted(present)}")
    return df


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its stored schema."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


class MarketTables:
    """The seven input tables of one market, read lazily from a directory.

    Each table is read on first use; reading only touches Parquet footers, so
    a job pays for the tables it actually uses.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _read(self, name: str) -> DataFrame:
        return require_columns(read_table(self.spark, self.root, name),
                               REQUIRED_COLUMNS[name], name)

    @cached_property
    def trade_ticks(self) -> DataFrame:
        return self._read("trade_ticks")

    @cached_property
    def trade_ticks_v1(self) -> DataFrame:
        return self._read("trade_ticks_v1")

    @cached_property
    def holding_snapshot(self) -> DataFrame:
        return self._read("holding_snapshot")

    @cached_property
    def symbol_master(self) -> DataFrame:
        return self._read("symbol_master")

    @cached_property
    def symbol_rules(self) -> DataFrame:
        return self._read("symbol_rules")

    @cached_property
    def symbol_aliases(self) -> DataFrame:
        return self._read("symbol_aliases")

    @cached_property
    def daily_prices(self) -> DataFrame:
        return self._read("daily_prices")

    def trade_layouts(self) -> list[DataFrame]:
        return [self.trade_ticks, self.trade_ticks_v1]

    def check_all(self) -> None:
        """Fail early if any input table lacks a required column."""
        for name in INPUT_TABLES:
            getattr(self, name)


def conform_trades(df: DataFrame, name: str = "trades") -> DataFrame:
    """One trade layout -> the merged schema: columns picked by name, typed.

    Extra columns (``time``, ``board``, ...) are dropped; integers widen to
    BIGINT. Values and NULLs are kept as sent.
    """
    require_columns(df, TRADE_COLUMNS, name)
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in TRADE_SCHEMA])


def merge_trade_files(layouts: Iterable[DataFrame]) -> DataFrame:
    """Append trade rows of every layout into one table with one schema.

    Columns are matched by name, not position, so each layout may order its
    columns differently or carry extra ones. Every input row gives one output
    row; nothing is filtered or repaired.
    """
    frames = [conform_trades(df, f"trade layout {i}") for i, df in enumerate(layouts)]
    merged = frames[0]
    for df in frames[1:]:
        merged = merged.unionByName(df)
    return merged
