"""Adjusted movements, running positions and their derived tables.

Plan shape of ``daily_positions``: the opening holdings and the trade legs
are adjusted by a join with the price ratios (broadcast while the price table
is under Spark's size threshold), appended, shuffled once by account and symbol,
netted per day and accumulated with one window over each pair. After netting, a
pair has at most one row per trading day, however skewed the trading is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeledger.functions.numbers import MONEY_SUM_TYPE, MONEY_TYPE, money_zero, month_of

POSITION_COLUMNS = ["date", "symbol", "accountId", "heldShares", "netCashOut", "netCashIn"]


def _ratios(ratios: DataFrame) -> DataFrame:
    return ratios.select("date", "symbol", "ratio")


def adjust_holdings(holdings: DataFrame, ratios: DataFrame, keep_unpriced: bool = False,
                    null_quantity: float | None = 1.0) -> DataFrame:
    """Opening holdings in today's share units: ``quantity / ratio``.

    Each holding pairs with every ratio row of its date and symbol. A NULL
    ratio counts as 1 and a NULL quantity as one share. Without a price row
    the holding vanishes, unless ``keep_unpriced`` keeps it once at ratio 1.
    ``null_quantity=None`` keeps an unknown quantity unknown instead.
    """
    how = "left" if keep_unpriced else "inner"
    joined = holdings.join(_ratios(ratios), on=["date", "symbol"], how=how)
    qty = F.col("nHeldShares").cast("double")
    if null_quantity is not None:
        qty = F.coalesce(qty, F.lit(float(null_quantity)))
    ratio = F.coalesce(F.col("ratio"), F.lit(1.0))
    return joined.select("date", "symbol", "accountId", F.try_divide(qty, ratio).alias("nHeldShares"))


def adjust_legs(legs: DataFrame, ratios: DataFrame, keep_unpriced: bool = False,
                key: str = "accountId") -> DataFrame:
    """Legs in today's share units; cash unchanged.

    Without a price row that day a leg vanishes, cash included; a NULL ratio
    gives NULL shares while the cash still counts. With ``keep_unpriced`` both
    cases use ratio 1 instead.
    """
    how = "left" if keep_unpriced else "inner"
    joined = legs.join(_ratios(ratios), on=["date", "symbol"], how=how)
    ratio = F.coalesce(F.col("ratio"), F.lit(1.0)) if keep_unpriced else F.col("ratio")
    return joined.select("date", "symbol", key,
                         F.try_divide(F.col("nTradeShares").cast("double"), ratio).alias("nTradeShares"),
                         "settlementValue", "cashOut", "cashIn")


def opening_movements(adjusted_holdings: DataFrame) -> DataFrame:
    """Opening holdings as movements with zero cash."""
    return adjusted_holdings.select(
        "date", "symbol", "accountId", "nHeldShares",
        money_zero().alias("cashOut"), money_zero().alias("cashIn"))


def leg_movements(adjusted_legs: DataFrame) -> DataFrame:
    """Adjusted legs as movements: shares moved and the leg's cash."""
    return adjusted_legs.select(
        "date", "symbol", "accountId", F.col("nTradeShares").alias("nHeldShares"),
        F.col("cashOut").cast(MONEY_TYPE), F.col("cashIn").cast(MONEY_TYPE))


def opening_and_trade_movements(adjusted_holdings: DataFrame, adjusted_legs: DataFrame) -> DataFrame:
    """Opening holdings as movements with zero cash, followed by the legs."""
    return opening_movements(adjusted_holdings).unionByName(leg_movements(adjusted_legs))


def net_daily_movements(movements: DataFrame, key: str = "accountId") -> DataFrame:
    """Net shares and cash per date, symbol and party; NULL party is a group."""
    return (movements.groupBy("date", "symbol", key)
            .agg(F.sum("nHeldShares").alias("nHeldShares"),
                 F.sum("cashOut").cast(MONEY_SUM_TYPE).alias("cashOut"),
                 F.sum("cashIn").cast(MONEY_SUM_TYPE).alias("cashIn")))


def _history(key: str) -> Window:
    return Window.partitionBy(key, "symbol").orderBy("date")


def running_positions(net: DataFrame, key: str = "accountId", with_month_end: bool = False) -> DataFrame:
    """Running balances per party and symbol after each active date.

    ``heldShares``, ``netCashOut`` and ``netCashIn`` sum the daily nets up to
    and including the row's date. Only dates with a movement appear; zero
    balances stay. With ``with_month_end`` a boolean column ``monthEnd`` marks
    a party's last active date in each month, computed in the same window
    pass (the next active date falls in another month, or there is none).
    """
    w = _history(key).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cols = [
        "date", "symbol", key,
        F.sum("nHeldShares").over(w).alias("heldShares"),
        F.sum("cashOut").over(w).cast(MONEY_SUM_TYPE).alias("netCashOut"),
        F.sum("cashIn").over(w).cast(MONEY_SUM_TYPE).alias("netCashIn"),
    ]
    if with_month_end:
        nxt = F.lead("date").over(_history(key))
        cols.append((nxt.isNull() | (month_of(nxt) != month_of(F.col("date")))).alias("monthEnd"))
    return net.select(*cols)


def daily_positions(adjusted_holdings: DataFrame, adjusted_legs: DataFrame,
                    with_month_end: bool = False) -> DataFrame:
    """Adjusted running share balance and cumulative cash per account and
    symbol after each active day. The snapshot counts as the start of its
    day; a negative balance is kept and flagged by ``invalid_holdings``."""
    net = net_daily_movements(opening_and_trade_movements(adjusted_holdings, adjusted_legs))
    return running_positions(net, with_month_end=with_month_end)


def repaired_positions(positions: DataFrame) -> DataFrame:
    """Running positions in which no balance is below zero.

    Shares that an account sold without ever having them must have come in outside
    of trading, by a converted rights offer or a transfer. ``receivedShares`` is the
    deepest shortfall of the pair up to the row's date, and is added to its balance.
    Both are rounded to 3 places; other columns stay. The window is the one that the
    running positions were made with, so it needs no new shuffle.
    """
    upto = _history("accountId").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lowest = F.min("heldShares").over(upto)
    received = F.when(lowest < 0, -lowest).otherwise(0.0)
    return (positions.withColumn("receivedShares", received)
            .withColumn("heldShares", F.round(F.col("heldShares") + F.col("receivedShares"), 3))
            .withColumn("receivedShares", F.round("receivedShares", 3)))


def invalid_holdings(positions: DataFrame, tolerance: float = 0.0) -> DataFrame:
    """Account and symbol pairs whose balance ever falls below ``-tolerance``.

    The default has no tolerance, so a tiny negative residue counts; NULL
    balances never do. The positions themselves are not removed.
    """
    return (positions.filter(F.col("heldShares") < -tolerance)
            .select("accountId", "symbol").distinct()
            .withColumn("invalidHolding", F.lit(1)))


def monthly_positions(positions_with_month_end: DataFrame) -> DataFrame:
    """The last daily position of each account and symbol in each active month.

    Takes the output of ``running_positions(..., with_month_end=True)``; the
    month-end rows are already marked, so this is a filter with no shuffle.
    """
    return (positions_with_month_end.filter(F.col("monthEnd"))
            .select(month_of(F.col("date")).alias("month"), *POSITION_COLUMNS))


def position_valuation(positions: DataFrame, prices: DataFrame) -> DataFrame:
    """Each position valued at that day's adjusted close, in Rial.

    A position pairs with every price row of its date and symbol; without one
    it appears once with NULL price and value.
    """
    px = prices.select("date", "symbol", "close_price_adjusted")
    return (positions.join(px, on=["date", "symbol"], how="left")
            .select("date", "symbol", "accountId", "heldShares", "close_price_adjusted",
                    (F.col("heldShares") * F.col("close_price_adjusted")).alias("value")))


def negative_position_report(positions: DataFrame) -> DataFrame:
    """For each pair that goes negative: first negative date, lowest balance,
    number of negative days and the balance on its latest date.

    Grouped on the window's own keys, so it reuses the positions' partitioning.
    """
    neg = F.col("heldShares") < 0
    return (positions.groupBy("accountId", "symbol")
            .agg(F.min(F.when(neg, F.col("date"))).alias("first_negative_date"),
                 F.min("heldShares").alias("min_held"),
                 F.count_if(neg).alias("n_negative_days"),
                 F.max_by("heldShares", "date").alias("last_held"))
            .filter(F.col("n_negative_days") > 0))


def broker_positions(adjusted_broker_legs: DataFrame) -> DataFrame:
    """Running adjusted balance and cash per broker and symbol, trades only.

    There is no opening balance: the snapshot carries no broker.
    """
    movements = adjusted_broker_legs.select(
        "date", "symbol", "broker", F.col("nTradeShares").alias("nHeldShares"), "cashOut", "cashIn")
    return running_positions(net_daily_movements(movements, key="broker"), key="broker")


def daily_trade_flows(legs: DataFrame) -> DataFrame:
    """Net unadjusted shares, gross sales and gross purchases per account,
    symbol and day; a NULL value adds 0 to both cash sums."""
    return (legs.groupBy("date", "symbol", "accountId")
            .agg(F.sum("nTradeShares").alias("nTradeShares"),
                 F.sum("cashOut").cast(MONEY_SUM_TYPE).alias("cashOut"),
                 F.sum("cashIn").cast(MONEY_SUM_TYPE).alias("cashIn")))


def month_balances(movements: DataFrame) -> DataFrame:
    """What moved within each month per account and symbol.

    ``moved`` is the month's net shares and ``lowest`` the lowest point of their running
    sum, counted from the month's start. Months add up to positions without their days
    (``current_positions``), so a late row changes its own month's row alone.
    Movements are shuffled once, by pair.
    """
    days = net_daily_movements(movements.repartition("accountId", "symbol")).withColumn("month", month_of(F.col("date")))
    upto = Window.partitionBy("accountId", "symbol", "month").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return (days.withColumn("running", F.sum("nHeldShares").over(upto))
            .groupBy("accountId", "symbol", "month")
            .agg(F.max("date").alias("date"), F.sum("nHeldShares").alias("moved"), F.min("running").alias("lowest"),
                 F.sum("cashOut").cast(MONEY_SUM_TYPE).alias("cashOut"),
                 F.sum("cashIn").cast(MONEY_SUM_TYPE).alias("cashIn")))


def current_positions(months: DataFrame) -> DataFrame:
    """Each pair's latest position and the lowest balance it ever had, from its months."""
    earlier = F.sum("moved").over(Window.partitionBy("accountId", "symbol").orderBy("month")
                                  .rowsBetween(Window.unboundedPreceding, -1))
    return (months.withColumn("lowest", F.coalesce(earlier, F.lit(0.0)) + F.col("lowest"))
            .groupBy("accountId", "symbol")
            .agg(F.max("date").alias("date"), F.sum("moved").alias("heldShares"), F.min("lowest").alias("lowestShares"),
                 F.sum("cashOut").cast(MONEY_SUM_TYPE).alias("netCashOut"),
                 F.sum("cashIn").cast(MONEY_SUM_TYPE).alias("netCashIn"))
            .select("symbol", "accountId", "date", "heldShares", "lowestShares", "netCashOut", "netCashIn"))


def monthly_position_valuation(portfolios: DataFrame) -> DataFrame:
    """Value of everything an account owns at each month end.

    ``n_positions`` counts the symbols with a balance, ``n_unpriced`` those
    without any price so far, whose value is unknown and left out. Values add up
    as decimals, so that the order of rows does not matter.
    """
    return (portfolios.groupBy("month", "accountId")
            .agg(F.count(F.lit(1)).alias("n_positions"),
                 F.count_if(F.col("price_date").isNull()).alias("n_unpriced"),
                 F.sum(F.col("value").cast("decimal(28,4)")).cast("double").alias("portfolio_value")))


def month_number(month: Column) -> Column:
    """``yyyyMM`` as a count of months, so that neighbours differ by one."""
    return (F.floor(month / 100) * 12 + month % 100 - 1).cast("int")


def month_of_number(number: Column) -> Column:
    """The ``yyyyMM`` that ``month_number`` counts as ``number``."""
    return (F.floor(number / 12) * 100 + number % 12 + 1).cast("int")


def carry_by_month(rows: DataFrame, keys: list[str], last: Column, carried: Column | None = None) -> DataFrame:
    """Repeat each month's row until the month before the key's next one.

    ``rows`` has one row per key and ``month`` (``yyyyMM``). ``last`` is the
    number of the last month to fill. Rows that fail ``carried`` are not repeated.
    """
    numbered = rows.withColumn("_number", month_number(F.col("month")))
    following = F.lead("_number").over(Window.partitionBy(*keys).orderBy("month"))
    until = F.coalesce(following - 1, F.greatest("_number", last))
    spans = numbered.withColumn("_until", until if carried is None else F.when(carried, until).otherwise(F.col("_number")))
    filled = spans.withColumn("_number", F.explode(F.sequence("_number", "_until"))).drop("_until")
    return filled.withColumn("month", month_of_number(F.col("_number"))).drop("_number")


def month_end_portfolios(monthly: DataFrame, prices: DataFrame) -> DataFrame:
    """What every account owned at each month end and what it was worth.

    ``monthly`` has each pair's last daily position of its active months and should
    be stored, as it is read three times. The position stands until the pair's next
    active month, so holdings that nobody touched are listed too. Every holder of a
    symbol gets the same price, the last one known by the end of the month. Months and
    prices are few and broadcast, so that the repeated rows are never shuffled.
    """
    months = monthly.select("month").distinct()
    last = month_number(months.agg(F.max("month")).scalar())
    held = (carry_by_month(monthly.select("month", "symbol", "accountId", "date", "heldShares"),
                           ["symbol", "accountId"], last)
            .join(F.broadcast(months), "month").withColumn("heldShares", F.round("heldShares", 3))
            .filter(F.col("heldShares") != 0))
    return (held.join(F.broadcast(month_end_prices(prices, last)), ["month", "symbol"], "left")
            .select("month", "symbol", "accountId", "date", "heldShares", F.col("close.date").alias("price_date"),
                    F.col("close.close_price_adjusted").alias("close_price_adjusted"),
                    (F.col("heldShares") * F.col("close.close_price_adjusted")).alias("value")))


def month_end_prices(prices: DataFrame, last: Column) -> DataFrame:
    """Each symbol's last known adjusted close at every month end, as ``close``.

    Months run up to the one numbered ``last``; of several values on a day the
    largest counts.
    """
    closes = (prices.filter(F.col("close_price_adjusted").isNotNull())
              .groupBy("symbol", F.floor(F.col("date") / 100).cast("int").alias("month"))
              .agg(F.max(F.struct("date", "close_price_adjusted")).alias("close")))
    return carry_by_month(closes, ["symbol"], last)


def carried_daily_balances(positions: DataFrame, calendar_dates: DataFrame) -> DataFrame:
    """Each pair's position on every calendar day from its first active day
    to the last calendar day, carried forward between active days.

    ``calendar_dates`` holds the days to fill (one ``date`` column, repeats
    allowed) and must include every position date. The calendar is one short list
    that every task has; each position row picks from it the days up to the pair's
    next active day. So the many output rows are neither joined nor shuffled. There
    is one per pair and day: their number is the feature, not a side effect.
    """
    days = calendar_dates.select("date").distinct()
    calendar = days.agg(F.sort_array(F.collect_list("date"))).scalar()
    numbered = days.select("date", F.row_number().over(Window.orderBy("date")).cast("int").alias("day"))
    following = F.lead("day").over(_history("accountId").orderBy("day"))
    spans = (positions.join(F.broadcast(numbered), "date")
             .withColumn("until", F.coalesce(following, F.size(calendar) + 1)).drop("date"))
    values = [c for c in positions.columns if c not in ("date", "symbol", "accountId")]
    return spans.select(F.explode(F.slice(calendar, F.col("day"), F.col("until") - F.col("day"))).alias("date"),
                        "symbol", "accountId", *values)
