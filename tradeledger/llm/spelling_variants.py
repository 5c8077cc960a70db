"""Grouping spelling variants: words that differ by one character.

Of two words that differ by one inserted, deleted or replaced character, one half
of either is found unchanged in the other: the last half at its end, or the first
half at its start. So each word searches for its last half exactly and extends the
match to the left with one error, and does the same in reverse with its first half.

Both searches run on an FM-index of the delimited vocabulary. The index holds the
sorted suffixes of all words; the suffixes that start with a string form one
interval of ranks, and the interval of the string with one more character in front
follows from two look-ups. The reverse direction indexes the reversed words.

The vocabulary is dealt out by halves, so that a word meets exactly the words that
share one with it, and each task indexes and searches its part. A half that very
many words share is split, and its searches go to every part.

Defined results: a word with no near word has no form and is its own root; ties go
to the smallest word in code-point order; NULL texts and words below the limits
count for nothing; an empty vocabulary gives no rows.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeledger.llm.common import Batches, bound_batches, saved

MIN_LENGTH = 5
MIN_COUNT = 3
# One in so many runs of letters loses a character: misspellings to be found again.
TYPO_RATE = 97
# Words of one half that one task may index, and index rows per task in general.
MAX_SHARED = 50_000
ROWS_PER_TASK = 200_000
QUERIES_AT_ONCE = 10_000
RUNS = re.compile(f"[a-zÀ-ÿ]{{{MIN_LENGTH},}}")


def _count_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        total = Counter()
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist()):
            # bytes.lower() changes A to Z alone.
            runs = Counter(map(re.Match.group, RUNS.finditer((text or b"").lower().decode())))
            seed = crc32(f"{doc_id}:".encode())
            for run, n in runs.items():
                h = crc32(run.encode(), seed)
                if h % TYPO_RATE == 0:
                    at = h % len(run)
                    run = run[:at] + run[at + 1:]
                total[run] += n
        yield pa.record_batch({"word": pa.array(total.keys(), pa.string()), "n": pa.array(total.values(), pa.int64())})


def count_words(documents: DataFrame) -> DataFrame:
    """Words of at least 5 letters that occur at least 3 times, with their counts ``n``.

    Words are runs of Latin letters, A to Z lower-cased. In documents that a hash of
    id and word picks, the word lacks one letter.
    """
    bound_batches(documents.sparkSession)
    return (documents.select("doc_id", "text").mapInArrow(_count_batches, "word string, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n"))
            .filter((F.col("n") >= MIN_COUNT) & (F.length("word") >= MIN_LENGTH)))


class SuffixIndex:
    """FM-index of distinct words; extends matches to the left."""

    def __init__(self, words: list[str]) -> None:
        text = np.frombuffer("".join(w + "\0" for w in words).encode("utf-32-le"), np.uint32)
        self.letters, code = np.unique(text, return_inverse=True)
        self.size = len(text)
        ends = np.flatnonzero(code == 0)
        # Delimiters rank by their place, so that no comparison goes past one.
        rank = np.where(code == 0, np.cumsum(code == 0) - 1, code + len(ends))
        order, step = np.argsort(rank, kind="stable"), 1
        while step <= max(map(len, words), default=0):
            key = rank * (rank.max() + 1) + np.r_[rank[step:], np.zeros(min(step, self.size), rank.dtype)]
            order = np.argsort(key, kind="stable")
            rank = np.empty_like(rank)
            rank[order] = np.r_[0, np.cumsum(np.diff(key[order]) != 0)]
            step *= 2
        before = code[order - 1]  # the last delimiter stands before the first word
        # (character, rank) of every suffix by the character before it.
        self.keys = np.sort(before * (self.size + 1) + np.arange(self.size))
        self.words = np.searchsorted(ends, order[before == 0])
        self.n_ends = len(ends)

    def extend(self, code: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank intervals after putting a character before the matched strings."""
        at = code * (self.size + 1)
        return np.searchsorted(self.keys, at + low), np.searchsorted(self.keys, at + high)

    def near(self, queries: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, word) that share the query's last half and differ by one character."""
        lengths = np.fromiter(map(len, queries), np.int64, len(queries))
        starts = np.cumsum(lengths) - lengths
        text = np.frombuffer("".join(queries).encode("utf-32-le"), np.uint32)
        code = np.minimum(np.searchsorted(self.letters, text), len(self.letters) - 1)
        code = np.where(self.letters[code] == text, code, len(self.letters))  # not in the index: matches nothing

        query, left = np.arange(len(queries)), lengths.copy()
        low, high = np.zeros(len(queries), np.int64), np.full(len(queries), self.n_ends)
        stop = lengths - lengths // 2
        while (busy := left > stop[query]).any():
            low[busy], high[busy] = self.extend(code[starts[query[busy]] + left[busy] - 1], low[busy], high[busy])
            left[busy] -= 1
            query, left, low, high = (x[low < high] for x in (query, left, low, high))

        found = []
        any_letter = np.arange(1, len(self.letters))
        while len(query):
            # The error happens here: a letter of the query is missing from the word, ...
            some = left > 0
            states = [(query[some], left[some] - 1, low[some], high[some])]
            # ... or the word has another letter, in place of the query's or besides it.
            q, l, c = (np.repeat(query, len(any_letter)), np.repeat(left, len(any_letter)),
                       np.tile(any_letter, len(query)))
            lo, hi = self.extend(c, np.repeat(low, len(any_letter)), np.repeat(high, len(any_letter)))
            q, l, c, lo, hi = (x[lo < hi] for x in (q, l, c, lo, hi))
            states.append((q, l, lo, hi))
            other = (l > 0) & (c != code[np.minimum(starts[q] + l - 1, len(code) - 1)])
            states.append((q[other], l[other] - 1, lo[other], hi[other]))
            found.append(self._finish(code, starts, *map(np.concatenate, zip(*states))))
            # Without an error so far: match one more letter.
            query, left, low, high = (x[some] for x in (query, left, low, high))
            low, high = self.extend(code[starts[query] + left - 1], low, high)
            query, left, low, high = (x[low < high] for x in (query, left - 1, low, high))
        pairs = np.unique(np.concatenate([np.empty((2, 0), np.int64), *found], axis=1), axis=1)
        return pairs[0], pairs[1]

    def _finish(self, code: np.ndarray, starts: np.ndarray, query: np.ndarray, left: np.ndarray,
                low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Match the rest exactly; keep the words that start there."""
        done = []
        while len(query):
            ended = left == 0
            first, last = self.extend(np.zeros(ended.sum(), np.int64), low[ended], high[ended])
            whole = first < last  # words are distinct: one at most
            done.append(np.stack([query[ended][whole], self.words[first[whole]]]))
            query, left, low, high = (x[~ended] for x in (query, left, low, high))
            low, high = self.extend(code[starts[query] + left - 1], low, high)
            query, left, low, high = (x[low < high] for x in (query, left - 1, low, high))
        return np.concatenate([np.empty((2, 0), np.int64), *done], axis=1)


def _search_part(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Search one task's words in its index, once for each direction."""
    part = pa.Table.from_batches(batches)
    if not part.num_rows:
        return
    for reverse in (False, True):
        rows = part.filter(pc.equal(part["reverse"], reverse))
        words = dict(zip(*(rows.filter(rows["indexed"])[c].to_pylist() for c in ("word", "n"))))
        queries = list(dict.fromkeys(rows.filter(pc.invert(rows["indexed"]))["word"].to_pylist()))
        if not words or not queries:
            continue
        names = list(words)
        turn = (lambda w: w[::-1]) if reverse else (lambda w: w)
        index = SuffixIndex([turn(w) for w in names])
        for at in range(0, len(queries), QUERIES_AT_ONCE):
            asked = queries[at:at + QUERIES_AT_ONCE]
            query, word = index.near([turn(q) for q in asked])
            pairs = [(asked[q], names[w]) for q, w in zip(query.tolist(), word.tolist())]
            yield pa.record_batch({"word": pa.array([q for q, _ in pairs], pa.string()),
                                   "near": pa.array([w for _, w in pairs], pa.string()),
                                   "near_n": pa.array([words[w] for _, w in pairs], pa.int64())})


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Every pair of words that differ by one character: ``word, near, near_n``.

    ``vocabulary`` has distinct words with a count ``n``; each pair comes both ways.
    """
    length = F.length("word")
    sides = vocabulary.select("word", "n", F.explode(F.array(F.lit(False), F.lit(True))).alias("reverse"))

    def with_half(rows: DataFrame, size: Column) -> DataFrame:
        half = F.when(F.col("reverse"), F.left("word", size)).otherwise(F.right("word", size))
        return rows.withColumn("half", half)

    # The searching word may be one shorter or longer, and so may its half.
    sizes = F.array_distinct(F.array(*[F.floor((length + d) / 2).cast("int") for d in (-1, 0, 1)]))
    indexed = with_half(sides.withColumn("size", F.explode(sizes)), F.col("size")).drop("size")
    asking = with_half(sides, F.floor(length / 2).cast("int"))
    shared = (indexed.groupBy("reverse", "half").agg(F.count("*").alias("words"))
              .filter(F.col("words") > MAX_SHARED)
              .select("reverse", "half", F.ceil(F.col("words") / MAX_SHARED).alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    placed = (indexed.join(shared, ["reverse", "half"], "left")
              .withColumn("part", F.pmod(F.xxhash64("word"), parts)).withColumn("indexed", F.lit(True)))
    sent = (asking.join(shared, ["reverse", "half"], "left")
            .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
            .withColumn("indexed", F.lit(False)))
    tasks = vocabulary.count() * 6 // ROWS_PER_TASK + vocabulary.sparkSession.sparkContext.defaultParallelism
    return (placed.unionByName(sent).repartition(tasks, "reverse", "half", "part")
            .select("word", "n", "reverse", "indexed")
            .mapInArrow(_search_part, "word string, near string, near_n bigint")
            .repartition("word").distinct())  # both directions find words that share both halves


def _follow(forms: DataFrame) -> DataFrame:
    """Each word's last form, for ``word, root`` with the next form as ``root``.

    Every round doubles the steps taken. A form is at least twice as frequent as its
    word, so there are no circles and few rounds.
    """
    while True:
        ahead = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        forms = saved(forms.join(ahead, "root", "left"), "spelling-roots")
        if forms.filter("next is not null").isEmpty():
            return forms.select("word", "root")
        forms = forms.select("word", F.coalesce("next", "root").alias("root"))


def group_variants(vocabulary: DataFrame) -> DataFrame:
    """Each word's usual form and the last form of the chain.

    A word's form is its most frequent near word, if that is at least twice as
    frequent as the word. ``n_near`` counts the near words.
    """
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")
    near = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), best)
    usual = -F.col("best.rank") >= 2 * F.col("n")
    words = saved(vocabulary.join(near, "word", "left").select(
        "word", F.when(usual, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(usual, -F.col("best.rank")).alias("form_n")),
        "spelling-forms")
    roots = _follow(words.filter("form is not null").select("word", F.col("form").alias("root")))
    return (words.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
