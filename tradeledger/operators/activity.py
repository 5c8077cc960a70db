"""Trading activity: turnover, broker group flows, top accounts, reach."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeledger.functions.numbers import MONEY_SUM_TYPE, MONEY_TYPE, money_zero, month_of

# Sketch size for distinct-account estimates: 2^14 registers give a relative
# standard error near 0.8%, and small sets are kept as exact coupon lists.
HLL_LG_CONFIG_K = 14


def symbol_daily_turnover(universe_trades: DataFrame) -> DataFrame:
    """Trades, shares and money per date and symbol; NULLs skipped."""
    return (universe_trades.groupBy("date", "symbol")
            .agg(F.count(F.lit(1)).alias("n_trades"),
                 F.sum("nTradeShares").alias("shares"),
                 F.sum("tradeSettlementValue").cast(MONEY_SUM_TYPE).alias("value")))


def broker_group_daily_flows(universe_trades: DataFrame) -> DataFrame:
    """Money bought and sold through each broker group per day.

    Each trade adds its value to the buyer group's ``buy_value`` and to the
    seller group's ``sell_value``; both sides come from one scan.
    """
    v = F.col("tradeSettlementValue")
    sides = F.array(
        F.struct(F.col("buyerBrokerGroup").alias("brokerGroup"), v.alias("buy"), F.lit(None).cast(MONEY_TYPE).alias("sell")),
        F.struct(F.col("sellerBrokerGroup").alias("brokerGroup"), F.lit(None).cast(MONEY_TYPE).alias("buy"), v.alias("sell")),
    )
    flows = (universe_trades.select("date", F.inline(sides))
             .groupBy("date", "brokerGroup")
             .agg(F.coalesce(F.sum("buy"), money_zero()).cast(MONEY_SUM_TYPE).alias("buy_value"),
                  F.coalesce(F.sum("sell"), money_zero()).cast(MONEY_SUM_TYPE).alias("sell_value")))
    # Subtracting two 38-digit decimals would drop a decimal place; the sums
    # fit in 37 digits, so narrow them first and the difference stays exact.
    net = F.col("sell_value").cast("decimal(37,7)") - F.col("buy_value").cast("decimal(37,7)")
    return flows.withColumn("net_value", net.cast(MONEY_SUM_TYPE))


def top_accounts_by_traded_value(legs: DataFrame, k: int = 10) -> DataFrame:
    """Each month's ``k`` accounts with the largest gross traded value.

    Gross is the sum of absolute leg values per month and account. The
    ``row_number() <= k`` filter lets Spark keep only the top ``k`` per month
    in every map task before the shuffle, so a month's many accounts never
    meet in one task.
    """
    gross = (legs.filter(F.col("accountId").isNotNull())
             .groupBy(month_of(F.col("date")).alias("month"), "accountId")
             .agg(F.sum(F.abs(F.col("settlementValue"))).cast(MONEY_SUM_TYPE).alias("gross")))
    w = Window.partitionBy("month").orderBy(F.desc_nulls_last("gross"), F.asc("accountId"))
    return (gross.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k)
            .select("month", F.col("rank").cast("int"), "accountId", "gross"))


def _distinct_accounts_estimate(legs: DataFrame, key: str) -> DataFrame:
    """One sketch per group; NULL accounts are skipped by the sketch, so a
    group whose legs all lack an account estimates 0."""
    sketch = F.hll_sketch_agg(F.col("accountId"), HLL_LG_CONFIG_K)
    return legs.groupBy(key).agg(F.hll_sketch_estimate(sketch).cast("bigint").alias("n_accounts"))


def approx_traders_per_symbol(legs: DataFrame) -> DataFrame:
    """Estimated distinct accounts trading each symbol (HLL sketch)."""
    return _distinct_accounts_estimate(legs, "symbol")


def approx_daily_active_accounts(legs: DataFrame) -> DataFrame:
    """Estimated distinct accounts with a leg each day (HLL sketch)."""
    return _distinct_accounts_estimate(legs, "date")


def account_monthly_cash_flows(legs: DataFrame) -> DataFrame:
    """Sales proceeds, purchase cost and net cash per account and month.

    ``sales`` sums positive leg values, ``purchases`` negative ones (so it is
    negative), ``net_cash`` their sum; a leg with no value adds 0. A NULL
    account is its own group.
    """
    net = (F.col("cashOut") + F.col("cashIn")).cast("decimal(37,7)")
    return (legs.groupBy(month_of(F.col("date")).alias("month"), "accountId")
            .agg(F.count(F.lit(1)).alias("n_legs"),
                 F.sum("cashOut").cast(MONEY_SUM_TYPE).alias("sales"),
                 F.sum("cashIn").cast(MONEY_SUM_TYPE).alias("purchases"),
                 F.sum(net).cast(MONEY_SUM_TYPE).alias("net_cash")))


def new_entrant_cohorts(legs: DataFrame, opening_holdings: DataFrame) -> DataFrame:
    """Accounts grouped by the month they came in, and their trading since.

    New are accounts with trades but without any opening holding. Per entry month and
    later month with trades: how many of the group came in, how many traded, and for
    how much in total. Legs are added up per account and month first, so that no
    account has more rows than there are months.
    """
    holders = opening_holdings.select("accountId").distinct()
    active = (legs.filter("accountId is not null")
              .groupBy("accountId", month_of(F.col("date")).alias("month"))
              .agg(F.sum(F.abs("settlementValue")).cast(MONEY_SUM_TYPE).alias("gross"))
              .join(holders, "accountId", "left_anti")
              .withColumn("entryMonth", F.min("month").over(Window.partitionBy("accountId"))))
    months = (active.groupBy("entryMonth", "month")
              .agg(F.count("*").alias("nActive"),
                   F.coalesce(F.sum("gross"), money_zero()).cast(MONEY_SUM_TYPE).alias("grossValue")))
    entrants = F.max(F.when(F.col("month") == F.col("entryMonth"), F.col("nActive")))
    return months.select("entryMonth", "month", entrants.over(Window.partitionBy("entryMonth")).alias("nEntrants"),
                         "nActive", "grossValue")
