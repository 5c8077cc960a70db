"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeledger.llm.common import saved


def _hook(links: DataFrame, upward: bool) -> DataFrame:
    """Link every neighbour of a node to the smallest among them and the node.

    ``upward`` does so for the neighbours above the node, otherwise for those
    below it. The smallest neighbour is a grouped minimum that combines before
    the shuffle, so that a node with very many links is no burden.
    """
    if upward:
        both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        both = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    hooked = both.join(least, "a")
    if upward:
        return hooked.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    return (hooked.select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(least.select("a", F.col("low").alias("b"))).filter("a > b").distinct())


def _state(links: DataFrame) -> tuple:
    """Number and hash sum of the links, which tell whether a round changed any."""
    code = F.xxhash64("a", "b").cast("decimal(38,0)")
    return tuple(links.agg(F.count("*"), F.sum(code)).first())


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id: columns ``id``, ``component_id``.

    ``links`` has two columns of ids and may hold repeated links, loops and both
    directions; ids without a link to another id are not returned. Alternates
    large-star and small-star steps, which end in a star around each
    component's smallest id after about the logarithm of the longest path. Each
    round is written to the shared checkpoint folder; only the number of links and
    the sum of their hashes reach the driver.

    Earlier results may stand in for the links they came from: that saves rounds.
    """
    a, b = links.columns
    stars = saved(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                  .filter("a > b").distinct(), "links")
    before, after = None, _state(stars)
    while before != after:
        stars = saved(_hook(_hook(stars, upward=True), upward=False), "links")
        before, after = after, _state(stars)
    top = stars.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct()
    return stars.select(F.col("a").alias("id"), F.col("b").alias("component_id")).union(top)
