"""Daily prices and the corporate action adjustment ratio."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeledger.functions.numbers import RIAL_PER_UNIT
from tradeledger.operators.symbols import SymbolRules, normalize_symbol_column

# Inclusive bounds of the analysis period, as Jalali yyyyMMdd keys.
FIRST_ANALYSIS_DATE = 13000101
LAST_ANALYSIS_DATE = 14001230


def clean_prices(raw: DataFrame, start: int = FIRST_ANALYSIS_DATE, end: int = LAST_ANALYSIS_DATE) -> DataFrame:
    """Prices within ``[start, end]``, renamed, market cap in 10^7 Rial.

    The date filter is on the stored integer key, so it reaches the Parquet
    scan. Symbols are kept as written. Whole-row repeats are removed; two
    differing rows for one date and symbol both stay.
    """
    return (raw.filter(F.col("jalaliDate").between(start, end))
            .select(F.col("jalaliDate").alias("date"), F.col("name").alias("symbol"),
                    "close_price", "close_price_adjusted", "shrout",
                    (F.col("MarketCap") / F.lit(RIAL_PER_UNIT)).alias("mktcap"))
            .distinct())


def normalize_price_symbols(prices: DataFrame, rules: SymbolRules) -> DataFrame:
    """Clean prices with their tickers normalized like trade tickers; rows
    that become wholly equal count once."""
    return normalize_symbol_column(prices, "symbol", rules).distinct()


def adjustment_ratios(prices: DataFrame) -> DataFrame:
    """``ratio = close_price_adjusted / close_price`` per price row.

    NULL when the close is 0 or either price is NULL. Two differing price
    rows for one date and symbol give two ratios.
    """
    return prices.select("date", "symbol",
                         F.try_divide(F.col("close_price_adjusted"), F.col("close_price")).alias("ratio"))
