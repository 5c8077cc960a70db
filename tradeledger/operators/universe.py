"""The universe: the set of securities an analysis keeps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeledger.operators.symbols import ADDITION_KINDS, DENY_KIND, SymbolRules, with_normalized_symbol


def build_universe(symbol_master: DataFrame, rules: SymbolRules, normalize_lists: bool = False) -> DataFrame:
    """Normalized master tickers plus the added lists, minus denied symbols.

    Additions are taken exactly as written (an addition typed with Arabic
    letters therefore matches no cleaned symbol); denial is compared exactly
    and wins over an addition. NULL is never a member. One row per symbol.
    With ``normalize_lists`` the added and denied names are normalized like
    the master first, so a list typed with other letter forms still matches.
    """
    master = with_normalized_symbol(symbol_master.select("Ticker"), "Ticker", "symbol", rules).select("symbol")
    additions = rules.listed(*ADDITION_KINDS)
    denied = rules.listed(DENY_KIND)
    if normalize_lists:
        additions = with_normalized_symbol(additions, "symbol", "_n", rules).select(F.col("_n").alias("symbol"))
        denied = with_normalized_symbol(denied, "symbol", "_n", rules).select(F.col("_n").alias("symbol"))
    return (master.unionByName(additions)
            .filter(F.col("symbol").isNotNull())
            .join(denied, on="symbol", how="left_anti")
            .distinct())


def keep_in_universe(df: DataFrame, universe: DataFrame, column: str = "symbol") -> DataFrame:
    """Rows of ``df`` whose ``column`` equals a universe symbol exactly.

    A left semi join: repeated rows stay as often as they occur and NULL
    symbols drop. The universe is bounded by the number of listed securities, but
    Spark's estimate of its size is not, so it is broadcast by a hint. Otherwise
    the rows would be shuffled by symbol, and a busy symbol fill one task.
    """
    keys = F.broadcast(universe.select(F.col("symbol").alias(column)))
    return df.join(keys, on=column, how="left_semi").select(*df.columns)
