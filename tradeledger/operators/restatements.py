"""Balances as they were known when a month closed, against what is known now."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeledger.functions.numbers import month_of
from tradeledger.operators.positions import carry_by_month, month_number
from tradeledger.operators.symbols import SymbolRules, with_normalized_symbol
from tradeledger.operators.trades import project_trades

LEAST_CHANGE = 0.01
NEVER = 999912


def file_month(file_name: Column) -> Column:
    """The ``yyyyMM`` in a ``trades_<yyyyMM>...`` file name; the last month there is without one."""
    digits = F.regexp_extract(file_name, r"trades_([0-9]{6})", 1)
    return F.coalesce(digits.try_cast("int"), F.lit(NEVER))


def arrived_shares(merged: DataFrame, rules: SymbolRules, universe: DataFrame, ratios: DataFrame) -> DataFrame:
    """Adjusted shares moved per account, symbol, month of trade and month of arrival.

    Repeated rows count once, from the first file that brought one of them. Cleaning
    symbols after that follows the order of ``clean_trades``.
    """
    sent = project_trades(merged.withColumn("ticket", file_month(F.col("file_name"))), keep_ticket=True)
    first = sent.groupBy(*[c for c in sent.columns if c != "ticket"]).agg(F.min("ticket").alias("arrived"))
    clean = (with_normalized_symbol(first, "symbol", "clean", rules).drop("symbol").withColumnRenamed("clean", "symbol")
             .join(universe, "symbol", "left_semi"))
    shares = F.col("nTradeShares")
    legs = clean.select("date", "symbol", "arrived", F.inline(F.array(
        F.struct(F.col("buyerAccountId").alias("accountId"), shares.alias("shares")),
        F.struct(F.col("sellerAccountId").alias("accountId"), (-shares).alias("shares")))))
    return (legs.join(ratios.select("date", "symbol", "ratio"), ["date", "symbol"])
            .groupBy("symbol", "accountId", month_of(F.col("date")).alias("month"), "arrived")
            .agg(F.sum(F.try_divide(F.col("shares").cast("double"), F.col("ratio"))).alias("shares")))


def restated_month_end_balances(arrived: DataFrame, adjusted_holdings: DataFrame) -> DataFrame:
    """Month-end balances that late trade rows changed: as first known, and as known now.

    ``arrived`` comes from ``arrived_shares``. A row counts for the final balance from
    its trade's month on, for the first known one from its arrival if that is later. Both
    are running sums over the months of the pair, so no month is calculated anew. A pair
    is listed in every month in which the two differ by 0.01 shares or more. NULL
    accounts are a series of their own.
    """
    opening = adjusted_holdings.select("symbol", "accountId", month_of(F.col("date")).alias("month"),
                                       F.lit(0).alias("arrived"), F.col("nHeldShares").alias("shares"))
    moved = arrived.unionByName(opening)
    months = moved.select("month").distinct()
    last = month_number(months.agg(F.max("month")).scalar())
    none = F.lit(0.0)
    shares = F.coalesce("shares", none)
    known = (moved.select("symbol", "accountId", F.inline(F.array(
                F.struct("month", none.alias("first"), shares.alias("final")),
                F.struct(F.greatest("month", "arrived").alias("month"), shares.alias("first"), none.alias("final")))))
             .groupBy("symbol", "accountId", "month").agg(F.sum("first").alias("first"), F.sum("final").alias("final")))
    upto = Window.partitionBy("symbol", "accountId").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    balances = known.select("symbol", "accountId", "month", F.sum("first").over(upto).alias("firstShares"),
                            F.sum("final").over(upto).alias("finalShares"))
    differ = F.abs(F.col("firstShares") - F.col("finalShares")) >= LEAST_CHANGE
    return (carry_by_month(balances, ["symbol", "accountId"], last, carried=differ).filter(differ)
            .join(months, "month")
            .select("month", "symbol", "accountId", F.round("firstShares", 3).alias("firstShares"),
                    F.round("finalShares", 3).alias("finalShares")))
