"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures.

A document is its set of distinct word shingles. Two documents are linked when
the sets' Jaccard similarity reaches a threshold, and linked documents form
groups of which one stays.

1. Documents with equal sets form a class; from here on only classes count.
2. Each class has a signature of 40 symbols, the lowest 16 bits that 40 hash
   functions take over its set. Signatures split into 8 chunks of 5 symbols. By
   the pigeonhole principle, signatures that differ in up to 15 symbols have a
   chunk with at most one difference, and each such chunk is found by looking it
   up with every symbol left out in turn: 40 keys. So all pairs within distance
   15 share a key. Beyond it most do too: at a similarity of 0.85 a pair is
   missed with a chance below 1 in a million.
3. Large groups of near copies are settled without forming their pairs: each key
   compares its classes with one hub, first the class that shares most keys with
   others, then a random one. Classes that links already connect are not compared
   again. Only classes of a key that are still unconnected after that are compared
   with each other. A parity bitmap of each set gives a lower bound on the
   difference of two sets, and pairs that cannot reach the threshold are dropped
   inside the join.
4. Every remaining pair is confirmed on the full sets.

Defined results: documents without words have an empty set, are linked with
nothing and stay; with fewer words than a shingle the whole sequence is one
shingle; rows with equal ids stay or go together with their group; a NULL
``doc_id`` counts as the largest id.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tradeledger.llm.common import NO_ID, U64, Batches, bound_batches, list_array, mix, saved, texts, word_hashes
from tradeledger.llm.components import connected_components

CHUNKS, CHUNK = 8, 5
SYMBOLS = CHUNKS * CHUNK
PARITY_WORDS = 16
RANDOM_HUBS = 1


def shingle_set(text: bytes, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words of a lower-cased text."""
    words = word_hashes(text.lower())
    if len(words) <= size:
        return mix(_chain(words[:, None])) if len(words) else words
    return np.unique(mix(_chain(np.stack([words[i:len(words) - size + 1 + i] for i in range(size)]))))


def _chain(words: np.ndarray) -> np.ndarray:
    """One hash for each column of word hashes, dependent on their order."""
    return reduce(lambda h, w: (h ^ w) * U64(0x9E3779B97F4A7C15) + (h >> U64(29)), words,
                  np.full(words.shape[1], len(words), U64))


def _class_key(shingles: np.ndarray) -> int:
    """A signed 64-bit key that equal sets share."""
    return xxh3_64_intdigest(shingles.tobytes()) - 2**63


def _describe(size: int):
    """Set size, class key, lookup keys and parity bitmap of each document."""
    seeds = np.random.default_rng(7).integers(0, 2**63, (2, SYMBOLS), U64) | U64(1)
    kept = [[c * CHUNK + i for i in range(CHUNK) if i != out] for c in range(CHUNKS) for out in range(CHUNK)]
    tags = mix(np.arange(1, len(kept) + 1, dtype=U64))

    def run(batches: Batches) -> Batches:
        for batch in batches:
            n, keys, lookups, parity = [], [], [], []
            for text in texts(batch):
                shingles = shingle_set(text, size)
                n.append(len(shingles))
                keys.append(_class_key(shingles))
                if not len(shingles):
                    lookups.append(np.empty(0, np.int64))
                    parity.append(np.zeros(PARITY_WORDS, np.int64))
                    continue
                symbols = np.array([((shingles ^ x) * m).min() for x, m in seeds.T]) >> U64(48)
                chunks = symbols[kept]
                packed = chunks[:, 0] << U64(48) | chunks[:, 1] << U64(32) | chunks[:, 2] << U64(16) | chunks[:, 3]
                lookups.append(mix(packed ^ tags).view(np.int64))
                odd = np.bincount((shingles % U64(64 * PARITY_WORDS)).astype(np.int64),
                                  minlength=64 * PARITY_WORDS) & 1
                parity.append(np.packbits(odd.astype(np.uint8)).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("rank"), pa.array(n, pa.int64()), pa.array(keys, pa.int64()),
                 list_array(lookups, pa.int64()), list_array(parity, pa.int64()), batch.column("text_key")],
                names=["doc_id", "rank", "n_shingles", "class_key", "lookups", "parity", "text_key"])

    return run


def _sets(size: int):
    """The shingle set of each document, with the key of its class."""

    def run(batches: Batches) -> Batches:
        for batch in batches:
            sets = [shingle_set(t, size) for t in texts(batch)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([_class_key(s) for s in sets], pa.int64()),
                 list_array([s.view(np.int64) for s in sets], pa.int64())], names=["class_key", "shingles"])

    return run


def _may_reach(percent: int) -> Column:
    """Whether the similarity of classes ``x`` and ``y`` can reach the threshold.

    The bits in which the parity bitmaps differ never outnumber the shingles
    that only one of the sets has.
    """
    apart = reduce(Column.__add__, [
        F.bit_count(F.col("x.parity")[i].bitwiseXOR(F.col("y.parity")[i])) for i in range(PARITY_WORDS)])
    total = F.col("x.n_shingles") + F.col("y.n_shingles")
    return (100 + percent) * apart <= (100 - percent) * total


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose full sets reach the threshold."""
    left = sets.select(F.col("class_key").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("class_key").alias("b"), F.col("shingles").alias("right"))
    common = F.size(F.array_intersect("left", "right"))
    return (pairs.join(left, "a").join(right, "b")
            .filter(100 * common >= percent * (F.size("left") + F.size("right") - common))
            .select("a", "b"))


def _to_hubs(places: DataFrame, order: Column) -> DataFrame:
    """Pairs of each key's hub, the class highest in ``order``, and classes of other groups."""
    hubs = places.groupBy("lookup").agg(
        F.max(F.struct(order.alias("order"), "class_key", "hub_group")).alias("hub"))
    return (places.join(hubs, "lookup").filter("hub_group != hub.hub_group")
            .select(F.col("hub.class_key").alias("a"), F.col("class_key").alias("b")).distinct())


def _open_places(places: DataFrame, groups: DataFrame) -> DataFrame:
    """``places`` with their new groups, for keys that still hold more than one group."""
    renewed = (places.drop("hub_group").join(groups.withColumnRenamed("id", "class_key"), "class_key", "left")
               .select("lookup", "class_key", "degree", F.coalesce("component_id", "class_key").alias("hub_group")))
    several = (renewed.groupBy("lookup").agg(F.min("hub_group").alias("low"), F.max("hub_group").alias("high"))
               .filter("low < high").select("lookup"))
    return renewed.join(several, "lookup")


def near_duplicate_groups(documents: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets are at least ``percent`` % similar.

    Takes ``doc_id`` and ``text``; returns ``doc_id``, ``n_shingles``,
    ``component_id`` (smallest id of the group), ``kept``, ``group_key`` (one for
    each group, NULL without words) and ``text_key`` (a hash of the text).
    """
    bound_batches(documents.sparkSession)
    source = documents.select("doc_id", F.coalesce("doc_id", F.lit(NO_ID)).alias("rank"), "text",
                              F.xxhash64("text").alias("text_key"))
    docs = saved(source.mapInArrow(
        _describe(shingle), "doc_id long, rank long, n_shingles long, class_key long,"
        " lookups array<long>, parity array<long>, text_key long"), "signatures")
    classes = (docs.filter("n_shingles > 0").groupBy("class_key")
               .agg(F.min("rank").alias("first"), F.first("n_shingles").alias("n_shingles")))
    members = docs.join(classes.select("class_key", F.col("first").alias("rank")), ["class_key", "rank"])
    keys = members.select("class_key", F.explode("lookups").alias("lookup"))
    crowds = (keys.groupBy("lookup").agg(F.count("*").alias("crowd"))).filter("crowd > 1")
    shared = saved(keys.join(crowds, "lookup").distinct(), "shared-keys")
    degrees = shared.groupBy("class_key").agg(F.sum("crowd").alias("degree"))
    facts = saved(members.join(degrees, "class_key")
                  .select("class_key", "rank", "text_key", "degree", "n_shingles", "parity")
                  .dropDuplicates(["class_key"]), "candidates")
    # One text of each class. Repeated rows meet in the join, so dropping them moves nothing again.
    text = ["rank", "text_key"]
    sets = saved(source.join(facts.select(*text), text).dropDuplicates(text).select("text")
                 .mapInArrow(_sets(shingle), "class_key long, shingles array<long>"), "shingle-sets")

    places = (shared.select("lookup", "class_key").join(facts.select("class_key", "degree"), "class_key")
              .withColumn("hub_group", F.col("class_key")))
    groups = None
    for order in (F.col("degree"), *(F.xxhash64("lookup", "class_key", F.lit(i)) for i in range(RANDOM_HUBS))):
        found = _confirm(_to_hubs(places, order), sets, percent)
        groups = connected_components(found if groups is None else groups.union(found))
        places = saved(_open_places(places, groups), "places")
    rest = places.join(facts.select("class_key", "n_shingles", "parity"), "class_key")
    across = (rest.alias("x").join(rest.alias("y"), (F.col("x.lookup") == F.col("y.lookup"))
                                   & (F.col("x.class_key") < F.col("y.class_key"))
                                   & (F.col("x.hub_group") != F.col("y.hub_group")) & _may_reach(percent))
              .select(F.col("x.class_key").alias("a"), F.col("y.class_key").alias("b")).distinct())
    groups = (connected_components(groups.union(_confirm(across, sets, percent)))
              .select(F.col("id").alias("class_key"), F.col("component_id").alias("group_key")))
    grouped = (classes.join(groups, "class_key", "left")
               .select("class_key", "first", F.coalesce("group_key", "class_key").alias("group_key")))
    leaders = grouped.groupBy("group_key").agg(F.min("first").alias("leader"))
    leader = F.coalesce("leader", "rank")
    return (docs.select("doc_id", "rank", "n_shingles", "class_key", "text_key")
            .join(grouped.join(leaders, "group_key").select("class_key", "group_key", "leader"), "class_key", "left")
            .select("doc_id", "n_shingles", F.when(leader != NO_ID, leader).alias("component_id"),
                    (leader == F.col("rank")).alias("kept"), "group_key", "text_key"))


def drop_near_duplicates(documents: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """The documents, all columns, with one row of each group of near-duplicates.

    The row with the smallest id stays. Texts without words are in no group and
    all stay.
    """
    found = near_duplicate_groups(documents, shingle, percent).filter("group_key is not null")
    best = (found.select("group_key", F.struct(F.coalesce("doc_id", F.lit(NO_ID)).alias("rank"), "text_key").alias("best"))
            .groupBy("group_key").agg(F.min("best").alias("best")).select("best.*"))
    rows = documents.select(F.struct("*").alias("row"), F.coalesce("doc_id", F.lit(NO_ID)).alias("rank"),
                            F.xxhash64("text").alias("text_key"),
                            F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False)).alias("has_words"))
    kept = rows.filter("has_words").join(best, ["rank", "text_key"], "left_semi").dropDuplicates(["rank", "text_key"])
    return kept.select("row").union(rows.filter("not has_words").select("row")).select("row.*")


def digest(groups: DataFrame) -> DataFrame:
    """The groups without the keys that only later steps need."""
    return groups.select("doc_id", "n_shingles", "component_id", "kept")
