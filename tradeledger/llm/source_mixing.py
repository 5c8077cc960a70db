"""Mixing sources to target weights by weighted fair queueing.

Every source sends its documents, in shuffled order, through one shared link.
A document's virtual finish time is the number of its source's words up to its
end, divided by the source's target. Sorted by finish time, the sources are
interleaved in proportion to their targets at every point of the mix. All
sources are busy until time 1, at which the words sent add up to the total
budget; documents that are under way then are cut there.

A source with a target above its own size starts over, at most ``repeats``
times in all; what it cannot use is shared among the others by weight.

Running sums are taken in two levels, within hash buckets and over the buckets
of a source, so that a source with a third of all rows is spread over tasks.

Defined results: a NULL or empty text has size 0 and takes no words; NULL is a
source of its own, the last; rows that repeat are mixed as they come; the
shuffled order depends on ``doc_id`` and text alone, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeledger.llm.common import saved

REPEATS = 3
BUCKETS = 256


def word_count(text: Column) -> Column:
    """Number of words separated by ASCII white space; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: dict[str | None, int], weights: tuple[int, ...] = (1, 2, 3),
            repeats: int = REPEATS) -> dict[str | None, float]:
    """Words to take from each source of a mix as large as all sources together.

    Sources in code point order, NULL last, weigh ``weights``, repeated. A target
    stops at ``repeats`` times its source's size, and the excess is shared again
    by weight until none is above.
    """
    names = sorted(sizes, key=lambda n: (n is None, n or ""))
    weight = {n: weights[i % len(weights)] for i, n in enumerate(names)}
    left, open_names, result = float(sum(sizes.values())), set(names), {}
    while open_names:
        share = left / sum(weight[n] for n in open_names)
        full = {n for n in open_names if weight[n] * share >= repeats * sizes[n]}
        if not full:
            return result | {n: weight[n] * share for n in open_names}
        for n in full:
            result[n] = float(repeats * sizes[n])
            left -= result[n]
        open_names -= full
    return result


def plan_mix(documents: DataFrame, columns: list[str] | None = None,
             weights: tuple[int, ...] = (1, 2, 3), repeats: int = REPEATS) -> DataFrame:
    """Virtual finish times and words taken of every document.

    Takes ``doc_id``, ``text`` and ``source``; returns ``row`` (a struct of
    ``columns``, by default all of them), ``size``, ``source_size``, ``target``
    and ``sends``: for each time that the source sends the document, ``finish``,
    the virtual time at its end, and ``taken``, the words sent before the budget
    runs out. Names of sources and their sizes reach the driver, one row each.
    """
    spark = documents.sparkSession
    order = F.xxhash64("doc_id", "text")
    rows = documents.select(
        F.struct(*(columns or ["*"])).alias("row"), F.col("source").alias("source"), "doc_id",
        word_count(F.col("text")).alias("size"), order.alias("order"),
        F.pmod(order, F.lit(BUCKETS)).alias("bucket"))
    totals = saved(rows.groupBy("source", "bucket").agg(F.sum("size").alias("words")), "source-sizes")
    sizes = {r.source: r.words for r in totals.groupBy("source").agg(F.sum("words").alias("words")).collect()}
    wanted = targets(sizes, weights, repeats)
    sources = spark.createDataFrame(
        [(n, sizes[n], float(wanted[n])) for n in sizes],
        "of_source string, source_size long, target double")
    before = (totals.withColumn("before", F.sum("words").over(
        Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)))
        .select(F.col("source").alias("of_source"), F.col("bucket").alias("of_bucket"),
                F.coalesce("before", F.lit(0)).alias("before"))
        .join(sources.withColumnRenamed("of_source", "name"), F.col("of_source").eqNullSafe(F.col("name")))
        .drop("name"))
    inside = F.sum("size").over(Window.partitionBy("source", "bucket").orderBy("order", "doc_id")
                                .rowsBetween(Window.unboundedPreceding, 0))
    placed = (rows.withColumn("end", inside)
              .join(before, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("bucket") == F.col("of_bucket")))
              .withColumn("end", F.col("end") + F.col("before")))
    rounds = F.greatest(F.lit(1), F.ceil(F.col("target") / F.greatest("source_size", F.lit(1))).cast("int"))

    def send(again: Column) -> Column:
        end = F.col("end") + again * F.col("source_size")
        open_words = F.round(F.col("target")).cast("long") - (end - F.col("size"))
        return F.struct(
            F.when(F.col("target") > 0, end / F.col("target")).otherwise(0.0).alias("finish"),
            F.greatest(F.lit(0), F.least("size", open_words)).cast("long").alias("taken"))

    return placed.select("row", "size", "source_size", "target",
                         F.transform(F.sequence(F.lit(0), rounds - 1), send).alias("sends"))


def mix_documents(documents: DataFrame, weights: tuple[int, ...] = (1, 2, 3), repeats: int = REPEATS) -> DataFrame:
    """The mix itself: whole documents with their own columns, in sending order.

    A document under way at the end of the budget stays if at least half of it
    was sent. Documents without words are sent once if their turn comes in time.
    """
    sends = plan_mix(documents, weights=weights, repeats=repeats).select(
        "row", "size", F.explode("sends").alias("send"))
    return (sends.filter("2 * send.taken >= size and (size > 0 or send.finish <= 1)")
            .orderBy("send.finish", "row.doc_id").select("row.*"))


def digest(plan: DataFrame) -> DataFrame:
    """Words taken from each document over all its turns, in order of the first turn."""
    taken = F.aggregate("sends", F.lit(0).cast("long"), lambda total, s: total + s.taken)
    return (plan.orderBy(F.col("sends")[0].finish, "row.doc_id")
            .select("row.doc_id", "size", "source_size", "target", taken.alias("taken")))
