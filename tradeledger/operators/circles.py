"""Shares that go round in a circle of accounts within one day.

Accounts that all reach each other by sales are the strongly connected components
of the day's trades in a symbol. They are found for all days and symbols at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeledger.sources.sinks import stored

MARKET = ["date", "symbol"]
NODE = [*MARKET, "account"]


def _inner(sales: DataFrame) -> DataFrame:
    """The sales whose seller also buys and whose buyer also sells; no other is in a circle."""
    sellers = sales.select(*MARKET, F.col("seller").alias("buyer")).distinct()
    buyers = sales.select(*MARKET, F.col("buyer").alias("seller")).distinct()
    return sales.join(sellers, [*MARKET, "buyer"], "left_semi").join(buyers, [*MARKET, "seller"], "left_semi")


def _spread(sales: DataFrame) -> DataFrame:
    """For every account the smallest one that reaches it (``source``) and that it reaches (``sink``).

    Every step hands both on by one sale, as grouped minima that combine before the
    shuffle. It ends when the sum of all marks, which only ever fall, stays the same.
    """
    account = F.explode(F.array("seller", "buyer")).alias("account")
    marks = stored(sales.select(*MARKET, account).distinct()
                   .select(*NODE, F.col("account").alias("source"), F.col("account").alias("sink")), "circle-marks")
    total = F.sum(F.col("source").cast("decimal(38,0)") + F.col("sink"))
    before, after = None, marks.agg(total).first()[0]
    while before != after:
        onward = (sales.join(marks.withColumnRenamed("account", "seller"), [*MARKET, "seller"])
                  .select(*MARKET, F.col("buyer").alias("account"), "source", F.lit(None).cast("long").alias("sink")))
        back = (sales.join(marks.withColumnRenamed("account", "buyer"), [*MARKET, "buyer"])
                .select(*MARKET, F.col("seller").alias("account"), F.lit(None).cast("long").alias("source"), "sink"))
        marks = stored(marks.unionByName(onward).unionByName(back).groupBy(*NODE)
                       .agg(F.min("source").alias("source"), F.min("sink").alias("sink")), "circle-marks")
        before, after = after, marks.agg(total).first()[0]
    return marks


def circle_members(sales: DataFrame) -> DataFrame:
    """Accounts that reach each other by sales: ``date, symbol, account, groupId``.

    ``sales`` has distinct ``date, symbol, seller, buyer``. An account whose smallest source is
    also its smallest sink belongs to that one's group. Sales between accounts with different
    marks cross no circle, so they are cut, and what is left is marked again. Each round settles at
    least the smallest account of every connected part.
    """
    found = None
    rest = stored(_inner(sales), "circle-sales")
    while not rest.isEmpty():
        marks = _spread(rest)
        settled = marks.filter("source = sink").select(*NODE, F.col("source").alias("groupId"))
        found = settled if found is None else found.unionByName(settled)
        ends = [marks.select(*MARKET, F.col("account").alias(side), F.struct("source", "sink").alias(f"{side}_marks"))
                for side in ("seller", "buyer")]
        open_sales = (rest.join(ends[0], [*MARKET, "seller"]).join(ends[1], [*MARKET, "buyer"])
                      .filter("seller_marks = buyer_marks and seller_marks.source != seller_marks.sink"))
        rest = stored(_inner(open_sales.select(*MARKET, "seller", "buyer")), "circle-sales")
    return found if found is not None else rest.select(*MARKET, F.col("seller").alias("account"), F.col("buyer").alias("groupId"))


def circular_trading_groups(universe_trades: DataFrame) -> DataFrame:
    """Accounts among which shares of a symbol went round within a day, with what they traded there.

    Trades without shares, with a NULL account or of an account with itself do not count.
    ``groupId`` is the smallest account of the group; shares count trades inside it only.
    """
    sales = stored(universe_trades
                   .filter("nTradeShares > 0 and buyerAccountId != sellerAccountId")
                   .groupBy(*MARKET, F.col("sellerAccountId").alias("seller"), F.col("buyerAccountId").alias("buyer"))
                   .agg(F.sum("nTradeShares").alias("shares")), "daily-sales")
    members = circle_members(sales.drop("shares"))
    sides = [members.select(*MARKET, F.col("account").alias(side), F.col("groupId").alias(f"{side}_group"))
             for side in ("seller", "buyer")]
    inside = (sales.join(sides[0], [*MARKET, "seller"]).join(sides[1], [*MARKET, "buyer"])
              .filter("seller_group = buyer_group"))
    none = F.lit(0).cast("long")
    accounts = (inside.select(*MARKET, F.col("seller_group").alias("groupId"), F.inline(F.array(
                    F.struct(F.col("seller").alias("accountId"), F.col("shares").alias("sold"), none.alias("bought")),
                    F.struct(F.col("buyer").alias("accountId"), none.alias("sold"), F.col("shares").alias("bought")))))
                .groupBy(*MARKET, "accountId", "groupId")
                .agg(F.sum("sold").alias("soldShares"), F.sum("bought").alias("boughtShares")))
    sizes = accounts.groupBy(*MARKET, "groupId").agg(F.count("*").alias("nAccounts"))
    return (accounts.join(sizes, [*MARKET, "groupId"])
            .select(*MARKET, "accountId", "groupId", "nAccounts", "soldShares", "boughtShares"))
