"""Matching sold shares with the purchases that they came from, first in, first out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Shares add up as decimals, so that the ends of lots and sales meet exactly. One digit
# below the limit of 38 stays free, or a difference of two sums would lose its last place.
SHARE_TYPE, SHARE_SUM_TYPE = "decimal(28,12)", "decimal(37,12)"
LEAST_SHARES = 0.01


def _daily_dealings(adjusted_holdings: DataFrame, adjusted_legs: DataFrame) -> DataFrame:
    """Shares and money bought and sold per account, symbol and day; opening holdings on day 0."""
    opening = (adjusted_holdings.filter("accountId is not null and nHeldShares > 0")
               .select("accountId", "symbol", F.lit(0).alias("date"), F.col("nHeldShares").cast(SHARE_TYPE).alias("bought")))
    shares = F.col("nTradeShares").cast(SHARE_TYPE)
    is_lot = F.col("nTradeShares") > 0
    dealt = (adjusted_legs.filter("accountId is not null and nTradeShares != 0")
             .select("accountId", "symbol", "date", F.when(is_lot, shares).alias("bought"),
                     F.when(is_lot, -F.col("cashIn")).alias("paid"), F.when(~is_lot, -shares).alias("sold"),
                     F.when(~is_lot, F.col("cashOut")).alias("earned")))
    return (opening.unionByName(dealt, allowMissingColumns=True)
            .repartition("accountId", "symbol")  # serves the windows over the pair as well
            .groupBy("accountId", "symbol", "date")
            .agg(*[F.coalesce(F.sum(c), F.lit(0)).cast(SHARE_SUM_TYPE).alias(c) for c in ("bought", "sold")],
                 *[F.sum(c).cast("double").alias(c) for c in ("paid", "earned")]))


def matched_lots(adjusted_holdings: DataFrame, adjusted_legs: DataFrame, trading_dates: DataFrame) -> DataFrame:
    """One row per sale and purchase that it used up, with proceeds, cost and days held.

    A day's purchases of a pair of account and symbol are one lot, its sales one sale.
    Sales use up the earliest lots left, those of their own day included. Shares that
    were never bought in a trade, from the opening holdings or from outside, share one
    row per sale, without purchase date, days and cost. Rows below 0.01 shares are left
    out; NULL accounts and NULL shares do not count.

    Lots lie end to end on a line of shares, and so do the covered parts of sales: what
    is sold up to a day, less the deepest shortfall so far. Between two neighbouring ends
    on the line lies one lot and one sale. All of it happens in windows over the pair, which
    has at most two ends per trading day.
    """
    pair = Window.partitionBy("accountId", "symbol")
    upto = pair.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    before = pair.orderBy("date")

    def total(c: str | Column) -> Column:
        return F.sum(c).over(upto).cast(SHARE_SUM_TYPE)

    zero = F.lit(0).cast(SHARE_SUM_TYPE)
    days = (_daily_dealings(adjusted_holdings, adjusted_legs)
            .withColumns({"lot_end": total("bought"), "sold_end": total("sold")})
            .withColumn("missing", F.greatest(F.max(F.col("sold_end") - F.col("lot_end")).over(upto), zero).cast(SHARE_SUM_TYPE)))
    uncovered = F.col("missing") - F.coalesce(F.lag("missing").over(before), zero)
    lot = F.when(F.col("bought") > 0, F.struct("date", "bought", "paid"))
    sale = F.when(F.col("sold") > 0, F.struct("date", "sold", "earned"))
    ends = (days.withColumn("uncovered", uncovered.cast(SHARE_SUM_TYPE))
            .select("accountId", "symbol", "date", F.inline(F.array(
                F.struct(F.col("lot_end").alias("end"), lot.alias("lot"), F.lit(None).alias("sale"), zero.alias("uncovered")),
                F.struct((F.col("sold_end") - F.col("missing")).cast(SHARE_SUM_TYPE).alias("end"),
                         F.lit(None).alias("lot"), sale.alias("sale"), F.col("uncovered")))))
            .filter("lot is not null or sale is not null"))
    # From the far end back, the last lot and sale seen are those that cover the part below.
    back = pair.orderBy(F.desc("end"), F.desc("date"))
    seen = back.rowsBetween(Window.unboundedPreceding, 0)
    parts = ends.select(
        "accountId", "symbol", F.last("lot", True).over(seen).alias("lot"), F.last("sale", True).over(seen).alias("sale"),
        (F.col("end") - F.coalesce(F.lead("end").over(back), zero)).alias("shares"),
        F.col("sale").alias("own_sale"), "uncovered")
    bought = F.when(F.col("lot.date") > 0, F.col("lot"))
    used = (parts.select("accountId", "symbol", F.inline(F.array(
                F.struct("sale", bought.alias("lot"), F.col("shares").cast(SHARE_SUM_TYPE).alias("shares")),
                F.struct(F.col("own_sale").alias("sale"), F.lit(None).alias("lot"), F.col("uncovered").alias("shares")))))
            .filter("sale is not null and shares > 0")
            .groupBy("accountId", "symbol", "sale", "lot").agg(F.sum("shares").cast("double").alias("shares"))
            .filter(F.col("shares") >= LEAST_SHARES))
    numbered = trading_dates.select("date").distinct().select(
        "date", F.row_number().over(Window.orderBy("date")).cast("long").alias("day"))
    sold_on = numbered.select(F.col("date").alias("saleDate"), F.col("day").alias("sale_day"))
    bought_on = numbered.select(F.col("date").alias("purchaseDate"), F.col("day").alias("purchase_day"))
    return (used.withColumns({"saleDate": F.col("sale.date"), "purchaseDate": F.col("lot.date")})
            .join(sold_on, "saleDate", "left").join(bought_on, "purchaseDate", "left")
            .select("accountId", "symbol", "saleDate", "purchaseDate",
                    (F.col("sale_day") - F.col("purchase_day")).alias("tradingDays"), "shares",
                    (F.col("sale.earned") * F.col("shares") / F.col("sale.sold").cast("double")).alias("proceeds"),
                    (F.col("lot.paid") * F.col("shares") / F.col("lot.bought").cast("double")).alias("cost")))
