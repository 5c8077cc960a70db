"""A Merkle tree over a dataset, with a proof of membership for every row.

Each row becomes a leaf digest. The leaves of one group (say, a source), in
order of their key, form a tree in which 16 neighbours make one parent. The
groups' top digests form one more tree, whose top is the root of the dataset.
Whoever knows the root can check one row by its siblings alone.

A tree is rolled up in blocks of 256 leaves. The digits of a leaf's rank, base
16, are columns: grouping by all but the last digit nests 16 leaves in a parent,
grouping that digit away nests 16 parents in a block. The blocks' digests are the
leaves of the next round, so no task ever holds more than a block of a tree.
On the way down a block's own path arrives as one more row of the same grouping;
the nested children are then exploded with their siblings, without a join.

Defined results: a NULL value differs from every text, the empty one included;
NULL groups and keys come first; rows with equal keys are ordered by their leaf
digests; a tree of one leaf has that leaf as its top; an empty dataset has no
root and no proofs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeledger.llm.common import ascii_lower, fold_of, saved

FAN_OUT = 16
BLOCK = FAN_OUT**2
NO_PATH = "cast(array() as array<struct<left:string,right:string>>)"


def row_digest(values: list[Column]) -> Column:
    """Digest of a row: each value with its length in bytes, NULL as ``-``."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf digest leads to along a path of siblings."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step.left, node, step.right), 256))


def path_digest(path: Column) -> Column:
    """One digest of all siblings of a path, from the leaf upwards, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step.left, step.right)), ""), 256)


def rank_leaves(leaves: DataFrame) -> DataFrame:
    """Add each leaf's ``rank`` in its ``tree``, from 0, and the tree's ``size``.

    Rows are sorted by range, so a large tree spreads over many tasks. A row's
    number within its task becomes a rank by the counts of the tasks before.
    """
    order = ["tree", "key", "digest"]
    placed = saved(leaves.repartitionByRange(*order).sortWithinPartitions(*order)
                   .withColumn("place", F.monotonically_increasing_id()), "ordered-leaves")
    task = F.shiftright("place", 33)
    tasks = (placed.groupBy(F.col("tree").alias("of"), task.alias("task"))
             .agg(F.count("*").alias("n"), F.min("place").alias("first")))
    tree = Window.partitionBy("of")
    earlier = F.sum("n").over(tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    shifts = tasks.select("of", "task", (F.coalesce(earlier, F.lit(0)) - F.col("first")).alias("shift"),
                          F.sum("n").over(tree).alias("size"))
    return (placed.join(shifts, F.col("tree").eqNullSafe(F.col("of")) & (task == F.col("task")))
            .withColumn("rank", F.col("place") + F.col("shift")).drop("of", "task", "shift", "place", "key"))


def _nest(level: int) -> list[Column]:
    """Gather sorted ``nodes`` and what is known from ``above``, with their parent's digest.

    A tree that has a single node left at this level keeps its digest.
    """
    nodes = F.array_sort(F.collect_list("node"))
    joined = F.sha2(F.array_join(F.transform(nodes, lambda n: n.digest), ""), 256)
    return [F.max("size").alias("size"), nodes.alias("nodes"), F.first("above", ignorenulls=True).alias("above"),
            F.when(F.max("size") > FAN_OUT**level, joined).otherwise(F.get(nodes, F.lit(0)).digest).alias("digest")]


def _blocks(nodes: DataFrame, above: DataFrame | None = None) -> DataFrame:
    """Nest ranked nodes: one row per ``tree`` and ``block`` of 256 of them.

    ``above`` has a row per block (``tree, block, above``) that joins its group.
    """
    rank, place = F.col("rank"), F.col("rank") % FAN_OUT
    rest = [c for c in nodes.columns if c not in ("tree", "size", "rank")]
    rows = nodes.select("tree", "size", F.floor(rank / BLOCK).alias("block"),
                        F.floor(rank / FAN_OUT % FAN_OUT).alias("digit"), F.struct(place.alias("place"), *rest).alias("node"))
    rows = rows.withColumn("above", F.lit(None)) if above is None else rows.unionByName(above, allowMissingColumns=True)
    parent = F.when(F.size("nodes") > 0, F.struct(F.col("digit").alias("place"), "digest", "nodes"))
    return (rows.repartition("tree", "block")
            .groupBy("tree", "block", "digit").agg(*_nest(0))
            .select("tree", "block", "size", "above", parent.alias("node"))
            .groupBy("tree", "block").agg(*_nest(1)))


def _climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The nodes of every round, and the top of each tree."""
    rounds = []
    while True:
        rounds.append(nodes)
        size = F.ceil(F.col("size") / BLOCK).alias("size")
        nodes = saved(_blocks(nodes.select("tree", "size", "rank", "digest"))
                      .select("tree", size, F.col("block").alias("rank"), "digest"), "manifest-nodes")
        if nodes.filter("size > 1").isEmpty():
            return rounds, nodes


def _explode(blocks: DataFrame, level: int) -> DataFrame:
    """One row per node of ``nodes``, its siblings put before the path from above."""
    digests = F.transform("nodes", lambda n: n.digest)

    def step(i: Column) -> Column:
        return F.struct(F.array_join(F.slice(digests, F.lit(1), i), "").alias("left"),
                        F.array_join(F.slice(digests, i + 2, F.lit(FAN_OUT)), "").alias("right"))

    path = F.col("above.path")
    at = F.transform("nodes", lambda node, i: F.struct(node.alias("node"), F.when(
        F.col("size") > FAN_OUT**level, F.concat(F.array(step(i)), path)).otherwise(path).alias("path")))
    return (blocks.select("tree", "block", "size", "above", F.explode(at).alias("at"))
            .select("tree", (F.col("block") * FAN_OUT + F.col("at.node.place")).alias("block"), "size",
                    F.col("above").withField("path", F.col("at.path")).alias("above"), "at.node.*"))


def _descend(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """Every leaf with its path to the root, from what is known of the trees' tops."""
    for nodes in reversed(rounds):
        leaves = _explode(_explode(_blocks(nodes, above), 1), 0)
        above = leaves.select("tree", "block", "above")
    return leaves


def prove_rows(leaves: DataFrame) -> DataFrame:
    """Proofs for ``leaves``: columns ``tree``, ``key``, ``digest`` and any others.

    Returns the other columns and ``digest, subroot, root, path``. ``path`` lists
    the siblings left and right of each node, from the leaf to the root.
    """
    rounds, tops = _climb(rank_leaves(leaves))
    groups = tops.select(F.lit("").alias("tree"), F.col("tree").alias("key"), F.col("tree").alias("group"), "digest")
    group_rounds, top = _climb(rank_leaves(groups))
    root = top.select("tree", F.col("rank").alias("block"),
                      F.struct(F.col("digest").alias("root"), F.expr(NO_PATH).alias("path")).alias("above"))
    above = _descend(group_rounds, root).select(
        F.col("group").alias("tree"), F.lit(0).cast("long").alias("block"),
        F.struct("above.root", F.col("digest").alias("subroot"), "above.path").alias("above"))
    rest = [c for c in leaves.columns if c not in ("tree", "key", "digest")]
    return _descend(rounds, above).select(*rest, "digest", "above.subroot", "above.root", "above.path")


def document_leaves(documents: DataFrame) -> DataFrame:
    """Leaves of a table of documents, one tree per source, with a test of tampering.

    ``altered`` is the leaf after the letters A to Z of the text are lower-cased;
    this happens to the fifth of the documents whose id hashes to it.
    """
    def leaf(text: Column) -> Column:
        return row_digest([F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text])

    tampered = F.when(fold_of(F.col("doc_id"), 5) == 0, leaf(ascii_lower(F.col("text"))))
    return documents.select(F.col("source").alias("tree"), F.col("doc_id").alias("key"), "doc_id",
                            leaf(F.col("text")).alias("digest"), tampered.alias("altered"))


def check_documents(documents: DataFrame) -> DataFrame:
    """Proofs of all documents, and whether each leads its current leaf to the root."""
    folded = fold(F.coalesce("altered", "digest"), F.col("path"))
    return (prove_rows(document_leaves(documents))
            .select("doc_id", F.col("digest").alias("leaf"), "subroot", "root",
                    path_digest(F.col("path")).alias("proof_sha256"), folded.alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
