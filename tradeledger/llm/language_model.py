"""Scoring texts with a log-bilinear neural language model.

The next token is predicted from the ``CONTEXT`` tokens before it. Each of them
has a vector for its distance, and their sum is compared with an output vector
for every *symbol*. A symbol is one of the ``HEAD`` most frequent words, the end
of a text, or the class of all other words with the same hashed ending. A word's
probability is its symbol's, times its smoothed share of the symbol's class.

The vectors are trained in numpy by noise-contrastive estimation, on every
training text from its first word to its end. Each partition takes gradient steps
over its own texts, and after each of ``ROUNDS`` rounds the weights of all
partitions are averaged. A large corpus is dealt over the rounds, so that each
text is read in one of them; a small one is read in several.

Scoring normalises over all symbols with batched matrix products, so
probabilities add up to one. Word counts cover the whole training corpus too: the
``KNOWN`` most frequent words travel with the tasks, and the counts of all other
words are joined in Spark.

Defined results: a NULL text is empty and consists of the end token; a corpus
without training texts gives every word the same chance.
"""

from __future__ import annotations

from array import array
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tradeledger.llm.common import Batches, bound_batches, list_array, saved, texts

HEAD, ENDINGS = 127, 128
SYMBOLS = 1 + HEAD + ENDINGS
KNOWN = 200_000
CONTEXT, WIDTH = 5, 24
ROUNDS, ROUND_TOKENS = 6, 2_000_000
RUN = 64
WEIGHTS = SYMBOLS * (CONTEXT * WIDTH + WIDTH + 1)
PRIOR = 0.1
END = b""
CACHED_WORDS = 500_000


def _word_key(word: bytes) -> int:
    return xxh3_64_intdigest(word) - 2**63


def _ending(word: bytes) -> int:
    """Symbol of a word outside the head, from its last two bytes before punctuation."""
    stem = word.rstrip(b".,;:!?*&$%#|") or word
    return 1 + HEAD + xxh3_64_intdigest(stem[-2:]) % ENDINGS


def _count(batches: Batches) -> Batches:
    """Counts of the distinct tokens of each batch."""
    for batch in batches:
        counts: Counter[bytes] = Counter()
        for text in texts(batch):
            counts.update(text.lower().split())
        counts[END] = batch.num_rows
        yield pa.RecordBatch.from_arrays(
            [pa.array([_word_key(w) for w in counts], pa.int64()),
             pa.array([0 if w == END else _ending(w) for w in counts], pa.int32()),
             pa.array(counts.values(), pa.int64())], names=["word", "ending", "n"])


def _tables(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Views of flat weights: by symbol its context vectors, its output vector and its bias."""
    inputs, outputs, bias = np.split(weights, [SYMBOLS * CONTEXT * WIDTH, WEIGHTS - SYMBOLS])
    return inputs.reshape(SYMBOLS, -1), outputs.reshape(SYMBOLS, -1), bias


def _sums(symbols: np.ndarray, rows: np.ndarray, places: np.ndarray | None = None) -> np.ndarray:
    """Sum by symbol of ``rows``, or of those at ``places``."""
    order = np.argsort(symbols, kind="stable")
    ranked = symbols[order]
    starts = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]])
    sums = np.zeros((SYMBOLS, rows.shape[1]), np.float32)
    sums[ranked[starts]] = np.add.reduceat(rows[order if places is None else places[order]], starts, axis=0)
    return sums


class Model:
    """Trained vectors with the counts that turn symbols into words."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, classes: dict[int, tuple[int, int]],
                 total: int, distinct: int, ends: int) -> None:
        """``words`` and ``counts`` in falling order of count, the end token excluded."""
        self.total, self.ends = total, ends
        self.norm = total + PRIOR * (distinct + 1)
        self.head = {int(w): i + 1 for i, w in enumerate(words[:HEAD])}
        self.order = np.argsort(words)
        self.words, self.counts = words[self.order], counts[self.order]
        # Words and tokens of each class that are not in the head.
        self.class_norm = np.ones(SYMBOLS)
        self.unigram = np.ones(SYMBOLS)
        self.unigram[0] += ends
        self.unigram[1:1 + len(self.head)] += counts[:HEAD]
        for symbol in range(1 + HEAD, SYMBOLS):
            n, v = classes.get(symbol, (0, 0))
            self.class_norm[symbol] = n + PRIOR * (v + 1)
            self.unigram[symbol] += n
        self.unigram /= self.unigram.sum()
        # The weights, and the sums of their squared steps.
        self.weights = np.full((2, WEIGHTS), 1e-3, np.float32)
        self.weights[0] = np.random.default_rng(11).normal(0, 0.1, WEIGHTS)
        _tables(self.weights[0])[2][:] = np.log(self.unigram)

    def symbol(self, word: bytes) -> int:
        return self.head.get(_word_key(word)) or _ending(word)

    def train(self, sample: list[bytes], seed: int = 0, noise: int = 64, rate: float = 0.05,
              symbols: dict[bytes, int] | None = None) -> int:
        """One pass of noise-contrastive estimation with AdaGrad steps; returns the tokens seen.

        Each true symbol is told apart from ``noise`` symbols drawn from the
        unigram distribution, shared by a step. A step takes runs of ``RUN``
        tokens from all over the sample.
        """
        symbols = _Symbols(self) if symbols is None else symbols
        chain, real = [], []
        for text in sample:
            words = text.lower().split()
            chain += [np.zeros(CONTEXT, np.int16), np.fromiter(map(symbols.__getitem__, words), np.int16, len(words)),
                      np.zeros(1, np.int16)]
            real += [np.zeros(CONTEXT, np.float32), np.ones(len(words) + 1, np.float32)]
        if not chain:
            return 0
        # The first tokens are context only; the last run is filled up.
        spare = np.zeros(-(sum(map(len, chain)) - CONTEXT) % RUN, np.int16)
        places = np.concatenate([*real, spare.astype(np.float32)])
        runs = np.lib.stride_tricks.sliding_window_view(np.concatenate([*chain, spare]), RUN + CONTEXT)[::RUN]
        real = places[CONTEXT:].reshape(-1, RUN)
        rng = np.random.default_rng(seed)
        log_noise = np.log(noise * self.unigram).astype(np.float32)
        for at in np.array_split(rng.permutation(len(runs)), -(-len(runs) // min(32, 1 + len(runs) // 64))):
            draws = rng.choice(SYMBOLS, noise, p=self.unigram)
            step = self._slope(runs[at], real[at].ravel(), draws, log_noise)
            self.weights[1] += step * step
            self.weights[0] += rate * step / np.sqrt(self.weights[1])
        return int(places.sum())

    def _slope(self, runs: np.ndarray, real: np.ndarray, draws: np.ndarray, log_noise: np.ndarray) -> np.ndarray:
        """Mean derivative of the likelihood by each weight, over the ``real`` places of some runs."""
        inputs, outputs, bias = _tables(self.weights[0])
        target = runs[:, CONTEXT:].ravel()
        context = self.contexts(runs)
        wanted, drawn = outputs[target], outputs[draws]
        # Derivative of the logistic loss for true and for noise symbols.
        true = np.einsum("bd,bd->b", context, wanted) + bias[target] - log_noise[target]
        up = real / (1 + np.exp(np.clip(true, -30, 30)))
        down = context @ drawn.T
        down += bias[draws] - log_noise[draws]
        np.clip(down, -30, 30, out=down)
        np.exp(np.negative(down, out=down), out=down)
        down += 1
        np.divide(real[:, None], down, out=down)
        # A token acts on the CONTEXT places after it, whose slopes lie side by side.
        slopes = np.zeros((len(runs), RUN + 2 * CONTEXT, WIDTH), np.float32)
        slopes[:, CONTEXT:-CONTEXT] = (up[:, None] * wanted - down @ drawn).reshape(len(runs), RUN, WIDTH)
        after = np.lib.stride_tricks.sliding_window_view(slopes.ravel(), CONTEXT * WIDTH)[::WIDTH]
        place = (np.arange(len(runs))[:, None] * (RUN + 2 * CONTEXT) + np.arange(1, RUN + CONTEXT + 1)).ravel()
        step = np.empty(WEIGHTS, np.float32)
        to_inputs, to_outputs, to_bias = _tables(step)
        to_inputs[:] = _sums(runs.ravel(), after, place)
        to_outputs[:] = _sums(target, up[:, None] * context)
        to_bias[:] = np.bincount(target, up, SYMBOLS)
        np.subtract.at(to_outputs, draws, down.T @ context)
        np.subtract.at(to_bias, draws, down.sum(0))
        return step / max(real.sum(), 1)

    def contexts(self, runs: np.ndarray) -> np.ndarray:
        """Summed context vectors of every place of each run from ``CONTEXT`` on."""
        n = runs.shape[1] - CONTEXT
        vectors = _tables(self.weights[0])[0][runs]
        total = vectors[:, CONTEXT - 1:CONTEXT - 1 + n, :WIDTH].copy()
        for back in range(1, CONTEXT):
            total += vectors[:, CONTEXT - 1 - back:CONTEXT - 1 - back + n, back * WIDTH:(back + 1) * WIDTH]
        return total.reshape(-1, WIDTH)

    def log_chances(self, symbols: np.ndarray) -> np.ndarray:
        """Normalised log10 probability of each symbol from place ``CONTEXT`` on."""
        _, outputs, bias = _tables(self.weights[0])
        scores = self.contexts(symbols[None]) @ outputs.T
        scores += bias
        target = scores[np.arange(len(scores)), symbols[CONTEXT:]].astype(float)
        np.exp(scores, out=scores)
        return (target - np.log(scores @ np.ones(SYMBOLS, np.float32))) / np.log(10)


class _Symbols(dict):
    """Symbols of the words met so far."""

    def __init__(self, model: Model) -> None:
        super().__init__()
        self.model = model

    def __missing__(self, word: bytes) -> int:
        if len(self) > CACHED_WORDS:
            self.clear()
        self[word] = symbol = self.model.symbol(word)
        return symbol


def _train(model: Model, seed: int):
    """Weights after a pass over the texts of one partition, times the tokens seen."""

    def run(batches: Batches) -> Batches:
        part, symbols, seen = TaskContext.get().partitionId(), _Symbols(model), 0
        for i, batch in enumerate(batches):
            seen += model.train(texts(batch), [seed, part, i], symbols=symbols)
        if seen:
            yield pa.RecordBatch.from_pydict(
                {"part": [part], "seen": [seen], "weights": [(model.weights.astype(float) * seen).tobytes()]})

    return run


def _total(batches: Batches) -> Batches:
    """The sum of the weights of some partitions."""
    seen, weights = 0, np.zeros(2 * WEIGHTS)
    for batch in batches:
        for n, w in zip(batch.column("seen").to_pylist(), batch.column("weights").to_pylist()):
            seen += n
            weights += np.frombuffer(w)
    if seen:
        yield pa.RecordBatch.from_pydict({"seen": [seen], "weights": [weights.tobytes()]})


def train_on_all(model: Model, known: DataFrame) -> None:
    """Train ``model`` on every text of ``known``, in each partition by itself.

    A round reads about ``ROUND_TOKENS`` tokens or, of a large corpus, one of
    ``ROUNDS`` equal shares, so that all rounds together read every text.
    """
    shares = min(ROUNDS, max(1, model.total // ROUND_TOKENS))
    share = F.pmod(F.xxhash64("doc_id"), F.lit(shares))
    for i in range(ROUNDS):
        # Too few texts in a partition would teach it little before the averaging.
        parts = (known.filter(share == i % shares).select("text").coalesce(1 + model.total // ROUND_TOKENS)
                 .mapInArrow(_train(model, i), "part long, seen long, weights binary"))
        sums = (parts.repartition(16, "part").sortWithinPartitions("part")
                .mapInArrow(_total, "seen long, weights binary").collect())
        if sums:
            mean = sum(np.frombuffer(r.weights) for r in sums) / sum(r.seen for r in sums)
            model.weights = mean.astype(np.float32).reshape(2, -1)


def fit(counts: DataFrame, known: DataFrame) -> Model:
    """Train a model from word counts (``word``, ``ending``, ``n``) and the texts counted."""
    words = counts.filter("ending > 0")
    top = words.orderBy(F.desc("n"), "word").limit(KNOWN).select("word", "ending", "n").toArrow()
    word, ending, n = (top[c].to_numpy() for c in ("word", "ending", "n"))
    classes = {r.ending: [r.n, r.v] for r in
               words.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect()}
    for symbol, times in zip(ending[:HEAD].tolist(), n[:HEAD].tolist()):
        classes[symbol][0] -= times
        classes[symbol][1] -= 1
    total = counts.agg(F.sum("n").alias("n"), F.count("*").alias("v")).first()
    ends = counts.filter("ending = 0").agg(F.sum("n")).first()[0] or 0
    model = Model(word, n, {k: tuple(v) for k, v in classes.items()}, total.n or 0, total.v, ends)
    train_on_all(model, known)
    return model


class _Vocabulary(dict):
    """Numbers words as they come and keeps what scoring needs of each."""

    def __init__(self, model: Model) -> None:
        super().__init__()
        self.model = model
        self.hashes, self.symbols, self.counts = array("q"), array("q"), array("q")

    def __missing__(self, word: bytes) -> int:
        model, key = self.model, _word_key(word)
        at = np.searchsorted(model.words, key)
        found = at < len(model.words) and model.words[at] == key
        self.hashes.append(key)
        self.symbols.append(model.head.get(key) or _ending(word))
        self.counts.append(int(model.counts[at]) if found else -1)
        self[word] = len(self)
        return self[word]


def _score(model: Model):
    """Sums over the tokens with known counts, and the keys of all other words."""

    def run(batches: Batches) -> Batches:
        vocabulary = _Vocabulary(model)
        norm = np.log10(model.norm)
        class_norm = np.log10(model.class_norm)
        end_base = np.log10(model.ends + PRIOR) - norm
        for batch in batches:
            n_tokens, n_known, base, score, rest = [], [], [], [], []
            if len(vocabulary) > CACHED_WORDS:
                vocabulary = _Vocabulary(model)
            numbered = []
            for text in texts(batch):
                words = text.lower().split()
                numbered.append(np.fromiter(map(vocabulary.__getitem__, words), np.int64, len(words)))
            keys, symbols, counts = map(np.array, (vocabulary.hashes, vocabulary.symbols, vocabulary.counts))
            for ids in numbered:
                key, symbol, count = keys[ids], symbols[ids], counts[ids]
                known, tail = count >= 0, symbol > HEAD
                log_count = np.log10(np.where(known, count, 1) + PRIOR) * known
                chain = np.concatenate([np.zeros(CONTEXT, np.int64), symbol, [0]])
                chance = sum(model.log_chances(chain[i:i + 8192 + CONTEXT]).sum()
                             for i in range(0, len(chain) - CONTEXT, 8192))
                n_tokens.append(len(ids) + 1)
                n_known.append(int(known.sum()) + (model.ends > 0))
                base.append(log_count.sum() - norm * len(ids) + end_base)
                score.append(chance + (log_count * tail).sum() - class_norm[symbol[tail]].sum())
                rest.append(key[~known])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_tokens, pa.int64()), pa.array(n_known, pa.int64()),
                 pa.array(base, pa.float64()), pa.array(score, pa.float64()), list_array(rest, pa.int64())],
                names=["doc_id", "n_tokens", "n_known", "base", "score", "rest"])

    return run


def score_texts(documents: DataFrame, training: Column) -> DataFrame:
    """Log10 probability of every text under a model of the rows marked ``training``.

    Takes ``doc_id`` and ``text``; returns ``doc_id``, ``n_tokens``, ``n_known``
    (tokens seen in training), ``train_tokens``, ``base_score`` (smoothed unigram)
    and ``score`` (the neural model).
    """
    bound_batches(documents.sparkSession)
    known = documents.filter(training)
    counts = saved(known.select("text").mapInArrow(_count, "word long, ending int, n long")
                   .groupBy("word", "ending").agg(F.sum("n").alias("n")), "word-counts")
    model = fit(counts, known)
    parts = saved(documents.select("doc_id", "text").mapInArrow(
        _score(model), "doc_id long, n_tokens long, n_known long, base double, score double, rest array<long>")
        .withColumn("row", F.monotonically_increasing_id()), "partial-scores")
    rare = (parts.select("row", F.explode("rest").alias("word"))
            .join(counts.select("word", "n"), "word", "left")
            .groupBy("row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + PRIOR)).alias("log_count"),
                                F.count("n").alias("found")))
    extra = F.coalesce("log_count", F.lit(0.0))
    return parts.join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("found", F.lit(0))).alias("n_known"),
        F.lit(model.total).cast("long").alias("train_tokens"),
        (F.col("base") + extra).alias("base_score"), (F.col("score") + extra).alias("score"))
