"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. Its features are measures of its characters and
words, together with those of the lines before and after; the chain adds how
likely neighbouring lines are to agree. Forward-backward gives each line's
chance of being good, and their mean, weighted by length, is the document's. A
logistic curve fitted to the labels turns the mean into a probability.

Only documents are labelled, so in training each line takes its document's
label. Training uses a bounded sample: for each label, one document from each
of ``BUCKETS`` hash buckets of ids.

Defined results: a NULL text is empty and counts as one empty line; with no
labelled document, or labels of one kind only, every score is the share of good
labels (one half without any).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeledger.llm.common import Batches, bound_batches, texts

BUCKETS = 1500
SEGMENT = 40
UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = b"abcdefghijklmnopqrstuvwxyz"
DIGITS = b"0123456789"
STOPS = b".,;:'\"()-"
SYMBOLS = b"!#$%&*+/<=>?@[\\]^_`{|}~"


def line_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Features of each line (own, previous, next, constant) and the lines' lengths."""
    rows, sizes, before = [], [], set()
    for line in text.split(b"\n"):
        size, words = len(line), line.split()
        n, distinct = len(words), len(set(words))
        length = size or 1
        upper, lower, digits, stops, symbols = (
            (size - len(line.translate(None, c))) / length for c in (UPPER, LOWER, DIGITS, STOPS, SYMBOLS))
        rows.append((upper, lower, digits, stops * 5, symbols * 2, min(size, 400) / 400, n / length * 3,
                     distinct / (n or 1), line in before, n == 0, n < 4, symbols > 0.05, upper > 0.4,
                     n >= 6 and 3 * distinct < n))
        before.add(line)
        sizes.append(size)
    own = np.array(rows, np.float32)
    edge = np.zeros((1, own.shape[1]), np.float32)
    return np.hstack([own, np.vstack([edge, own[:-1]]), np.vstack([own[1:], edge]),
                      np.ones((len(own), 1), np.float32)]), np.array(sizes)


@dataclass
class ChainModel:
    """Weights of the features, log potentials of neighbouring labels, final curve."""

    weights: np.ndarray
    links: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def _pass(self, odds: np.ndarray, links: np.ndarray) -> np.ndarray:
        """What the lines on one side say about each line, as log odds of good.

        ``odds`` holds lines along its last axis.
        """
        message = np.zeros_like(odds)
        for t in range(1, odds.shape[-1]):
            x = odds[..., t - 1] + message[..., t - 1]
            message[..., t] = np.logaddexp(x + links[1, 1], links[0, 1]) - np.logaddexp(x + links[1, 0], links[0, 0])
        return message

    def messages(self, odds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Messages from the lines before and from the lines after."""
        return self._pass(odds, self.links), self._pass(odds[..., ::-1], self.links.T)[..., ::-1]

    def document_odds(self, features: np.ndarray, sizes: np.ndarray) -> float:
        """Log odds of the length-weighted mean chance that a line is good."""
        odds = (features @ self.weights)[None]
        before, after = self.messages(odds)
        good = 1 / (1 + np.exp(-np.clip(odds + before + after, -30, 30)))[0]
        mean = np.clip(np.average(good, weights=sizes + 1.0), 1e-6, 1 - 1e-6)
        return float(np.log(mean / (1 - mean)))

    def score(self, features: np.ndarray, sizes: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.document_odds(features, sizes) + self.shift, -30, 30))))


def train_chain(sample: list[tuple[np.ndarray, np.ndarray, int]], steps: int = 250, decay: float = 1e-3) -> ChainModel:
    """Maximum likelihood by Adam over segments of at most ``SEGMENT`` lines.

    ``sample`` holds features, line lengths and label of each document.
    """
    width = sample[0][0].shape[1] if sample else line_features(b"")[0].shape[1]
    model = ChainModel(np.zeros(width), np.zeros((2, 2)))
    labels = np.array([y for _, _, y in sample], float)
    if len(set(labels.tolist())) < 2:
        share = (labels.sum() + 1) / (len(labels) + 2) if len(labels) else 0.5
        model.slope, model.shift = 0.0, float(np.log(share / (1 - share)))
        return model
    parts = [(f[i:i + SEGMENT], y, 1 / np.ceil(len(f) / SEGMENT)) for f, _, y in sample
             for i in range(0, len(f), SEGMENT)]
    longest = max(len(f) for f, _, _ in parts)
    x = np.zeros((len(parts), longest, width), np.float32)
    real = np.zeros((len(parts), longest))
    for i, (f, _, _) in enumerate(parts):
        x[i, :len(f)], real[i, :len(f)] = f, 1
    y = np.array([p[1] for p in parts], float)
    share = np.array([p[2] for p in parts]) / len(sample)
    pairs = real[:, 1:] * share[:, None]
    moments = [np.zeros(width), np.zeros(width), np.zeros((2, 2)), np.zeros((2, 2))]
    for step in range(1, steps + 1):
        odds = (x @ model.weights) * real
        before, after = model.messages(odds)
        good = 1 / (1 + np.exp(-np.clip(odds + before + after, -30, 30)))
        to_weights = np.einsum("ij,ijk->k", (y[:, None] - good) * real * share[:, None], x) - decay * model.weights
        left, right = (odds + before)[:, :-1], (odds + after)[:, 1:]
        joint = np.stack([np.zeros_like(left) + model.links[0, 0], right + model.links[0, 1],
                          left + model.links[1, 0], left + right + model.links[1, 1]])
        joint = np.exp(joint - joint.max(0))
        joint /= joint.sum(0)
        expected = (joint * pairs).sum((1, 2)).reshape(2, 2)
        seen = np.diag([(pairs * (1 - y[:, None])).sum(), (pairs * y[:, None]).sum()])
        to_links = seen - expected - decay * 10 * model.links
        for value, first, second, slope in ((model.weights, *moments[:2], to_weights), (model.links, *moments[2:], to_links)):
            first += 0.1 * (slope - first)
            second += 0.01 * (slope ** 2 - second)
            value += 0.05 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    odds = np.array([model.document_odds(f, s) for f, s, _ in sample])
    weight = np.where(labels == 1, 1 / labels.sum(), 1 / (1 - labels).sum()) * 0.5
    for _ in range(500):
        wrong = (labels - 1 / (1 + np.exp(-np.clip(model.slope * odds + model.shift, -30, 30)))) * weight
        model.slope += 0.5 * (wrong @ odds) / (1 + np.abs(odds).mean())
        model.shift += 0.5 * wrong.sum()
    return model


def _sample_features(batches: Batches) -> Batches:
    for batch in batches:
        found = [line_features(t) for t in texts(batch)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("label"), pa.array([f.tobytes() for f, _ in found], pa.binary()),
             pa.array([s.astype(np.int64).tobytes() for _, s in found], pa.binary())],
            names=["label", "features", "sizes"])


def train_quality(documents: DataFrame, labels: DataFrame, buckets: int = BUCKETS) -> ChainModel:
    """Train on ``documents`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``label``).

    Rows with a NULL or other label than 0 and 1 are left out. At most twice
    ``buckets`` documents are used; their features reach the driver, not their
    texts.
    """
    order = F.xxhash64("doc_id")
    picks = (labels.filter("label in (0, 1) and doc_id is not null")
             .groupBy("label", F.pmod(order, F.lit(buckets)).alias("bucket"))
             .agg(F.min(F.struct(order.alias("order"), "doc_id")).alias("pick")).select("pick.doc_id", "label"))
    rows = (documents.select("doc_id", "text").join(F.broadcast(picks), "doc_id").select("label", "text")
            .mapInArrow(_sample_features, "label int, features binary, sizes binary").collect())
    width = line_features(b"")[0].shape[1]
    rows.sort(key=lambda r: (r.label, r.features))
    return train_chain([(np.frombuffer(r.features, np.float32).reshape(-1, width), np.frombuffer(r.sizes, np.int64),
                         r.label) for r in rows])


def score_quality(documents: DataFrame, model: ChainModel) -> DataFrame:
    """``doc_id`` and ``score``, the probability that the text is good."""

    bound_batches(documents.sparkSession)
    def run(batches: Batches) -> Batches:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([model.score(*line_features(t)) for t in texts(batch)], pa.float64())],
                names=["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")
