"""Removal of long passages that an earlier document already holds.

Every run of ``window`` consecutive words has a Rabin-Karp hash. Spark counts
the hashes: a window that also starts in a document with a smaller id is
repeated, and overlapping repeated windows merge into the largest intervals to
remove. The document with the smallest id keeps the passage.

Counting every window of a corpus as a row would shuffle several times the size
of the corpus. So each window first names an *anchor*: the run of ``window *
2 // 5`` words inside it with the smallest hash. Equal windows have equal
anchors, and neighbouring windows mostly share one, so there is one anchor row
for about 16 windows. Windows whose anchor occurs in a single document cannot be
repeated; all others are counted one by one. Nothing is sampled or capped.

Defined results: a NULL text is empty; a document shorter than a window keeps
all its words; rows that repeat a ``doc_id`` are judged alone, and equal ids
never remove each other's words; a NULL ``doc_id`` counts as the largest id.
Hashes have 64 bits: two different windows are taken for equal with a chance of
about 1 in 10**19 per pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeledger.llm.common import NO_ID, Batches, RollingHash, bound_batches, list_array, saved, texts, word_hashes

WINDOW = 50


def _anchors(window: int):
    """Anchor rows of each document: the anchor and the windows that name it."""
    part = max(1, window * 2 // 5)

    def run(batches: Batches) -> Batches:
        rolling = RollingHash()
        for batch in batches:
            rank, key = (batch.column(c).to_numpy() for c in ("rank", "text_key"))
            rows = []
            for i, text in enumerate(texts(batch)):
                parts = rolling(word_hashes(text), part)
                if len(parts) <= window - part:
                    continue
                views = sliding_window_view(parts, window - part + 1)
                at = views.argmin(1) + np.arange(len(views))
                first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
                rows.append((np.full(len(first), i), parts[at[first]], first,
                             np.diff(np.r_[first, len(at)])))
            if rows:
                doc, anchor, start, n = map(np.concatenate, zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rank[doc]), pa.array(key[doc]), pa.array(anchor.view(np.int64)),
                     pa.array(start.astype(np.int32)), pa.array(n.astype(np.int32))],
                    names=["rank", "text_key", "anchor", "start", "n"])

    return run


def _windows(window: int):
    """Hashes of the marked windows of each document."""

    def run(batches: Batches) -> Batches:
        rolling = RollingHash()
        for batch in batches:
            rank, key = (batch.column(c).to_numpy() for c in ("rank", "text_key"))
            for i, (text, marks) in enumerate(zip(texts(batch), batch.column("marks"))):
                hashes = rolling(word_hashes(text), window)
                runs = marks.values.flatten()
                start, n = (x.to_numpy() for x in runs)
                wanted = np.zeros(len(hashes) + 1, np.int32)
                np.add.at(wanted, start, 1)
                np.add.at(wanted, start + n, -1)
                at = np.flatnonzero(np.cumsum(wanted[:-1]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(at), rank[i])), pa.array(np.full(len(at), key[i])),
                     pa.array(hashes[at].view(np.int64)), pa.array(at.astype(np.int32))],
                    names=["rank", "text_key", "window", "start"])

    return run


def _cut(window: int):
    """Remove the words that the repeated windows of each document cover."""

    def run(batches: Batches) -> Batches:
        for batch in batches:
            kept_text, n_words, n_removed, intervals = [], [], [], []
            for text, starts in zip(texts(batch), batch.column("starts")):
                words = text.split()
                edge = np.zeros(len(words) + 1, np.int32)
                if starts.is_valid:
                    at = starts.values.to_numpy()
                    np.add.at(edge, at, 1)
                    np.add.at(edge, at + window, -1)
                gone = np.cumsum(edge[:-1]) > 0
                n_words.append(len(words))
                n_removed.append(int(gone.sum()))
                if n_removed[-1]:
                    words = [w for w, g in zip(words, gone.tolist()) if not g]
                kept_text.append(b" ".join(words))
                intervals.append(np.flatnonzero(np.diff(np.r_[False, gone, False])))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                 pa.array(kept_text, pa.binary()).cast(pa.string()), list_array(intervals, pa.int32())],
                names=["doc_id", "n_words", "n_removed", "kept_text", "removed"])

    return run


def remove_repeated_passages(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Each document without the words covered by windows of smaller ids.

    Takes ``doc_id`` and ``text``; returns ``doc_id``, ``n_words``,
    ``n_removed``, ``kept_text`` (kept words joined by one space) and
    ``removed`` (word positions at which removed intervals start and end, in
    turns). One text shuffle serves both joins that need texts.
    """
    bound_batches(documents.sparkSession)
    docs = documents.select(
        "doc_id", "text", F.coalesce("doc_id", F.lit(NO_ID)).alias("rank"),
        F.xxhash64("text").alias("text_key"))
    anchors = saved(docs.select("rank", "text_key", "text").mapInArrow(
        _anchors(window), "rank long, text_key long, anchor long, start int, n int"), "anchors")
    shared = (anchors.groupBy("anchor").agg(F.min("rank").alias("low"), F.max("rank").alias("high"))
              .filter("low < high").select("anchor"))
    marks = (anchors.join(shared, "anchor").groupBy("rank", "text_key")
             .agg(F.collect_set(F.struct("start", "n")).alias("marks")))
    windows = saved(docs.select("rank", "text_key", "text").join(marks, ["rank", "text_key"])
                    .mapInArrow(_windows(window), "rank long, text_key long, window long, start int"),
                    "windows")
    first = (windows.groupBy("window").agg(F.min("rank").alias("first"), F.max("rank").alias("last"))
             .filter("first < last").select("window", "first"))
    starts = (windows.join(first, "window").filter("rank > first").groupBy("rank", "text_key")
              .agg(F.collect_set("start").alias("starts")))
    return docs.join(starts, ["rank", "text_key"], "left").select("doc_id", "text", "starts").mapInArrow(
        _cut(window), "doc_id long, n_words long, n_removed long, kept_text string, removed array<int>")


def digest(result: DataFrame) -> DataFrame:
    """The result with the kept text as a SHA-256 digest."""
    return result.select("doc_id", "n_words", "n_removed",
                         F.sha2("kept_text", 256).alias("kept_sha256"))
