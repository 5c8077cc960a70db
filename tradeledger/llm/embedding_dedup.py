"""Near-duplicate embeddings by search in a robust-pruned neighbour graph.

1. Equal vectors form a class; only one vector of each class is searched.
2. Centroids fitted to a bounded sample cut the vectors into *shards* that
   overlap: each vector joins its nearest shards, as many as bring the share
   ``TOGETHER`` of the links of sampled vectors into a common shard. A shard with
   too many members is dealt into blocks, and each pair of blocks is a task of its
   own, so that no task holds an unbounded group.
3. Building: in each task every vector gets a short list of neighbours by robust
   pruning, which drops a candidate that is closer to a chosen neighbour than to
   the vector. The lists of all tasks are united by vector.
4. Searching: from each task's medoid, a greedy search follows the united lists
   towards each vector. While it finds vectors in range it expands, and goes on
   from every one of them until no list adds another.
5. Found pairs are verified with their cosine in double precision. A pair that
   several tasks hold counts in the first of them only.

Only numbers of links and a spanning forest of them leave a task, not the pairs.
``audit_recall`` compares the links of sampled vectors with an exact scan.

Defined results: vectors that are NULL, zero or hold NULL or non-finite values
have no links and stay; rows with equal ids are one row of the graph each, and a
NULL id counts as the largest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeledger.llm.common import NO_ID, saved
from tradeledger.llm.components import connected_components

SAMPLE = 4096
SHARD = 300
MAX_SHARDS = 16_384
OVERLAP, TOGETHER = 3, 0.98
BLOCK = 1500
AUDITED = 1000
DEGREE = 24
BEAM = 12


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _matrix(column: pa.Array) -> np.ndarray:
    """Rows of a list column, all of one length, in double precision."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def fit_centroids(sample: np.ndarray, n: int, rounds: int = 8) -> np.ndarray:
    """Spherical k-means over unit vectors."""
    centres = sample[np.random.default_rng(2).permutation(len(sample))[:n]]
    for _ in range(rounds):
        nearest = (sample @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > 1e-9, sums / np.maximum(size, 1e-9), centres)
    return centres


def _ranks(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Place of each centroid in the order of nearness to each vector, from 1."""
    order = np.argsort(-(vectors @ centres.T), axis=1)
    ranks = np.empty(order.shape, np.int16)
    np.put_along_axis(ranks, order, np.arange(1, len(centres) + 1, dtype=np.int16)[None], 1)
    return ranks


def fit_overlap(vectors: DataFrame, sample: pa.Table, centres: np.ndarray, threshold: float) -> int:
    """How many nearest shards a vector has to join, at least ``OVERLAP``.

    Compares the sampled vectors with all others. Takes ``node`` and ``embedding``.
    """
    nodes, queries = sample["node"].to_numpy(), _unit(_matrix(sample["embedding"].combine_chunks()))
    own = _ranks(queries, centres)

    def scan(batches):
        for batch in batches:
            others = _unit(_matrix(batch.column("embedding")))
            near = (queries @ others.T >= threshold) & (nodes[:, None] != batch.column("node").to_numpy())
            rows = np.flatnonzero(near.any(0))
            theirs = _ranks(others[rows], centres)
            query, other = np.nonzero(near[:, rows])
            for i in range(0, len(query), 5000):
                needed = np.maximum(own[query[i:i + 5000]], theirs[other[i:i + 5000]]).min(1)
                overlap, n = np.unique(needed, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(overlap, pa.int64()), pa.array(n, pa.int64())],
                                                 names=["overlap", "n"])

    needed = (vectors.select("node", "embedding").mapInArrow(scan, "overlap long, n long")
              .groupBy("overlap").agg(F.sum("n").alias("n")).orderBy("overlap").collect())
    together, total = 0, sum(r.n for r in needed)
    for r in needed:
        together += r.n
        if together >= TOGETHER * total:
            return max(OVERLAP, r.overlap)
    return OVERLAP


def _assign(centres: np.ndarray, overlap: int):
    """The nearest shards of each vector, in order of their number."""

    def nearest(column: pa.Array) -> pa.Array:
        near = _unit(_matrix(column)) @ centres.T
        k = min(overlap, len(centres))
        return pa.array(np.sort(np.argpartition(-near, k - 1, axis=1)[:, :k], axis=1).tolist(), pa.list_(pa.int32()))

    return F.arrow_udf(nearest, "array<int>")


def _tasks(blocks: dict[int, int]):
    """The tasks of each vector: its shards, or pairs of blocks of large shards."""

    def name(shard: int, a: int, b: int) -> int:
        return shard << 40 | min(a, b) << 20 | max(a, b)

    def seats(node: int, shards: list[int]) -> list[int]:
        found = []
        for s in shards:
            own = node % blocks[s]
            found += [name(s, own, b) for b in range(blocks[s]) if b != own] or [name(s, 0, 0)]
        return sorted(found)

    def deal(node: pa.Array, shards: pa.Array) -> pa.Array:
        return pa.array(map(seats, node.to_pylist(), shards.to_pylist()), pa.list_(pa.int64()))

    return F.arrow_udf(deal, "array<long>")


def robust_prune(vectors: np.ndarray, degree: int = DEGREE, alpha: float = 1.2) -> np.ndarray:
    """Neighbours of each unit vector by place, filled up with -1.

    For all vectors at once: take the nearest candidate left, then drop those
    that are nearer to it, by the factor ``alpha``, than to the vector itself.
    """
    n = len(vectors)
    near = vectors @ vectors.T
    np.fill_diagonal(near, -np.inf)
    pool = min(n - 1, 4 * degree)
    lists = np.full((n, degree), -1)
    if pool < 1:
        return lists
    candidates = np.argpartition(-near, pool - 1, axis=1)[:, :pool]
    own = np.take_along_axis(near, candidates, 1)
    order = np.argsort(-own, axis=1)
    candidates, own = np.take_along_axis(candidates, order, 1), np.take_along_axis(own, order, 1)
    apart, open_places = np.maximum(1 - own, 0), np.ones((n, pool), bool)
    rows = np.arange(n)
    for k in range(degree):
        some = open_places.any(1)
        if not some.any():
            break
        first = open_places.argmax(1)
        chosen = candidates[rows, first]
        lists[some, k] = chosen[some]
        between = 1 - near[chosen[:, None], candidates]
        open_places &= alpha * between > apart
        open_places[rows, first] = False
    return lists


def range_search(vectors: np.ndarray, graph: np.ndarray, least: float) -> np.ndarray:
    """Which vectors each vector reaches with a cosine of at least ``least``.

    ``graph`` is the matrix of links between places. A greedy search keeps the
    ``BEAM`` nearest vectors seen; all vectors in range are expanded as well.
    """
    n = len(vectors)
    start = int((vectors @ vectors.mean(0)).argmax())
    seen, done = np.zeros((n, n), bool), np.zeros((n, n), bool)
    near = np.full((n, n), -np.inf, np.float32)
    seen[:, start] = True
    near[:, start] = vectors @ vectors[start]
    active = np.arange(n)
    links = graph.astype(np.float32)
    while len(active):
        now = near[active]
        beam = min(BEAM, n)
        edge = np.partition(now, n - beam, axis=1)[:, n - beam]
        front = (now >= np.minimum(edge, least)[:, None]) & seen[active] & ~done[active]
        busy = front.any(1)
        active, front = active[busy], front[busy]
        done[active] |= front
        found = (front.astype(np.float32) @ links > 0) & ~seen[active]
        query, place = np.nonzero(found)
        for i in range(0, len(query), 200_000):
            q, p = active[query[i:i + 200_000]], place[i:i + 200_000]
            near[q, p] = np.einsum("ij,ij->i", vectors[q], vectors[p])
        seen[active] |= found
    return near >= least


def _forest(links: np.ndarray) -> list[tuple[int, int]]:
    """A spanning forest of the links, as pairs of places."""
    n, left, edges = len(links), np.ones(len(links), bool), []
    for root in range(n):
        if not left[root]:
            continue
        left[root], queue = False, [root]
        while queue:
            at = queue.pop()
            new = np.flatnonzero(links[at] & left)
            left[new] = False
            edges += [(at, int(v)) for v in new]
            queue += new.tolist()
    return edges


def _build(table: pa.Table) -> pa.Table:
    """Neighbour lists of the vectors of one task, as links in both directions."""
    node = table["node"].to_numpy()
    lists = robust_prune(_unit(_matrix(table["embedding"].combine_chunks())).astype(np.float32))
    source, k = np.nonzero(lists >= 0)
    a, b = node[source], node[lists[source, k]]
    return pa.table({"node": np.r_[a, b], "neighbour": np.r_[b, a]})


def _pairwise(test, a: np.ndarray, b: np.ndarray, step: int = 200_000) -> np.ndarray:
    """``test`` over pairs of places, some at a time to bound memory."""
    return np.concatenate([np.zeros(0, bool), *(test(a[i:i + step], b[i:i + step]) for i in range(0, len(a), step))])


def _search(threshold: float):
    def run(table: pa.Table) -> pa.Table:
        """Links counted for each vector of one task, and a forest of them."""
        table = table.sort_by("node")
        node, copies = table["node"].to_numpy(), table["copies"].to_numpy()
        vectors = _unit(_matrix(table["embedding"].combine_chunks()))
        n = len(node)
        lists = table["neighbours"].combine_chunks()
        source = np.repeat(np.arange(n), np.diff(lists.offsets.to_numpy()))
        to = lists.flatten().to_numpy()
        at = np.minimum(np.searchsorted(node, to), n - 1)
        inside = node[at] == to
        graph = np.zeros((n, n), bool)
        graph[source[inside], at[inside]] = True
        found = range_search(vectors.astype(np.float32), graph, threshold - 1e-4)
        a, b = np.nonzero(found | found.T)
        a, b = a[a != b], b[a != b]
        sure = _pairwise(lambda x, y: np.einsum("ij,ij->i", vectors[x], vectors[y]) >= threshold, a, b)
        a, b = a[sure], b[sure]
        # A pair that shares an earlier task is counted there.
        here, tasks = table["task"][0].as_py(), table["tasks"].to_pylist()
        places = {t: i for i, t in enumerate({t for ts in tasks for t in ts if t < here})}
        earlier = np.zeros((n, len(places)), bool)
        for i, ts in enumerate(tasks):
            earlier[i, [places[t] for t in ts if t < here]] = True
        new = _pairwise(lambda x, y: ~(earlier[x] & earlier[y]).any(1), a, b)
        n_links = np.bincount(a[new], weights=copies[b[new]], minlength=n).astype(np.int64)
        links = np.zeros((n, n), bool)
        links[a, b] = True
        edges = np.array(_forest(links), np.int64).reshape(-1, 2)
        return pa.table({
            "node": np.r_[node, node[edges[:, 0]]],
            "other": pa.concat_arrays([pa.nulls(n, pa.int64()), pa.array(node[edges[:, 1]])]),
            "n_links": np.r_[n_links, np.zeros(len(edges), np.int64)]})

    return run


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no NULL, NaN or infinite value, not all zero."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(whole & F.exists(vector, lambda x: x != 0), F.lit(False))


def link_embeddings(embeddings: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Links between vectors whose cosine is at least ``threshold``.

    Takes ``vec_id`` and ``embedding``; returns ``vec_id``, ``n_links``,
    ``component_id`` (smallest id reachable by links) and ``kept``.
    """
    rows = embeddings.select("vec_id", F.coalesce("vec_id", F.lit(NO_ID)).alias("rank"),
                             F.when(usable(F.col("embedding")), F.col("embedding")).alias("embedding"))
    classes = saved(rows.filter("embedding is not null").groupBy("embedding")
                    .agg(F.min("rank").alias("first"), F.count("*").alias("copies"))
                    .withColumn("node", F.monotonically_increasing_id()), "vectors")
    n = classes.count()
    if not n:
        return embeddings.select("vec_id", F.lit(0).cast("long").alias("n_links"),
                                 F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    sample = classes.orderBy(F.xxhash64("node")).limit(SAMPLE).select("node", "embedding").toArrow()
    centres = fit_centroids(_unit(_matrix(sample["embedding"].combine_chunks())),
                            min(MAX_SHARDS, len(sample), max(1, n // SHARD)))
    overlap = fit_overlap(classes, sample.slice(0, AUDITED), centres, threshold)
    placed = saved(classes.select("node", "embedding", "copies")
                   .withColumn("shards", _assign(centres, overlap)("embedding")), "shards")
    sizes = placed.select(F.explode("shards").alias("shard")).groupBy("shard").count().collect()
    blocks = {r.shard: -(-r["count"] // BLOCK) for r in sizes}
    tasks = placed.withColumn("tasks", _tasks(blocks)("node", "shards")).drop("shards")
    seats = saved(tasks.withColumn("task", F.explode("tasks")), "seats")
    graph = (seats.select("task", "node", "embedding").groupBy("task")
             .applyInArrow(_build, "node long, neighbour long")
             .groupBy("node").agg(F.collect_set("neighbour").alias("neighbours")))
    found = saved(seats.join(graph, "node", "left")
                  .withColumn("neighbours", F.coalesce("neighbours", F.array().cast("array<bigint>")))
                  .groupBy("task").applyInArrow(_search(threshold), "node long, other long, n_links long"),
                  "vector-links")
    ids = classes.select("node", "first")
    links = (found.filter("other is not null").join(ids, "node").select(F.col("first").alias("a"), "other")
             .join(ids.withColumnRenamed("node", "other"), "other").select("a", F.col("first").alias("b")))
    counts = (found.groupBy("node").agg(F.sum("n_links").alias("n_links"))
              .join(classes, "node").select("embedding", "first", (F.col("n_links") + F.col("copies") - 1).alias("n_links")))
    groups = connected_components(links)
    facts = counts.join(groups, F.col("first") == F.col("id"), "left").select(
        "embedding", "n_links", F.coalesce("component_id", "first").alias("leader"))
    leader = F.coalesce("leader", "rank")
    return rows.join(facts, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.when(leader != NO_ID, leader).alias("component_id"), (leader == F.col("rank")).alias("kept"))


def audit_recall(embeddings: DataFrame, result: DataFrame, threshold: float = 0.9) -> float:
    """Share of the links of ``AUDITED`` sampled vectors that ``result`` has.

    They are drawn from all usable vectors, whether or not ``result`` has links of
    them, and compared with all others in double precision. Returns 1 if they have
    no link.
    """
    good = embeddings.select("vec_id", "embedding").filter(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    drawn = good.orderBy(F.xxhash64("vec_id"), "vec_id").limit(AUDITED)
    picks = drawn.join(result.select("vec_id", "n_links"), "vec_id", "left").toArrow()
    if not len(picks):
        return 1.0
    queries = _unit(_matrix(picks["embedding"].combine_chunks()))

    def scan(batches):
        for batch in batches:
            near = queries @ _unit(_matrix(batch.column("embedding"))).T >= threshold
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(queries))), pa.array(near.sum(1))], names=["query", "n"])

    exact = good.select("embedding").mapInArrow(scan, "query long, n long").groupBy("query").agg(F.sum("n").alias("n"))
    wanted = {r.query: r.n - 1 for r in exact.collect()}
    have = picks["n_links"].fill_null(0).to_pylist()
    total = sum(wanted.values())
    return sum(min(have[q], n) for q, n in wanted.items()) / total if total else 1.0
