"""Packing documents into training sequences, similar documents side by side.

A document's hashed vector of letter pairs is projected to a few dimensions, and
its place on the Hilbert curve through them is its key. Range-sorted by key,
documents with similar words are neighbours. Each range is then cut into sequences of
``length`` tokens; a document may continue in the next sequence. What is left at
the end of a range is cut at powers of two, which need no padding, so that every
token stands in exactly one sequence and no sequence is padded.

Defined results: a NULL text is empty and gives the end token alone; equal keys
are ordered by ``doc_id`` and text, so reruns and repeated tasks agree.
"""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeledger.llm.common import Batches, bound_batches, texts

LENGTH = 4096
DIMENSIONS, BITS, FEATURES = 3, 16, 1024
YIELDED = 1_000_000
CACHED_WORDS = 250_000


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Place of each row of integer coordinates along the Hilbert curve.

    The curve's inverse turns and flips the axes bit by bit, then applies a
    Gray code; the interleaved bits of the result are the key.
    """
    x = [c.astype(np.int64) for c in points.T]
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i in range(len(x)):
            high = (x[i] >> level & 1).astype(bool)
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(high, x[0] ^ low, x[0] ^ swap)
            x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    key = np.zeros_like(turn)
    for level in range(bits - 1, -1, -1):
        for c in x:
            key = key << 1 | ((c ^ turn) >> level & 1)
    return key


def _text_keys():
    """A function from texts to their keys along the curve."""
    axes = np.random.default_rng(5).standard_normal((FEATURES, DIMENSIONS))

    def keys(text: pa.Array) -> pa.Array:
        vectors = np.zeros((len(text), DIMENSIONS))
        for i, t in enumerate(text.cast(pa.binary()).to_pylist()):
            if t:
                letters = np.frombuffer(t, np.uint8).astype(np.uint16)
                counts = np.bincount((letters[1:] * 37 + letters[:-1]) % FEATURES, minlength=FEATURES)
                vectors[i] = counts @ axes / max(1.0, np.sqrt(counts @ counts))
        scaled = np.clip((vectors + 4) / 8, 0, 1) * ((1 << BITS) - 1)
        return pa.array(hilbert_keys(scaled.astype(np.int64), BITS))

    return F.arrow_udf(keys, "long")


class WordEncoder:
    """Token ids of texts, as little-endian 32-bit integers, word by word.

    The tokenizer never joins characters across ASCII white space, so the ids of
    a text are those of its words in a row, and each word is encoded once.
    """

    def __init__(self, tokenizer: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer)
        self._known: dict[bytes, bytes] = {}

    def __call__(self, text: bytes) -> bytes:
        words = text.split()
        new = [w for w in set(words) if w not in self._known]
        if new:
            if len(self._known) > CACHED_WORDS:
                self._known.clear()
                new = list(set(words))
            self._learn(new)
        return b"".join(map(self._known.__getitem__, words))

    def _learn(self, words: list[bytes]) -> None:
        """Encode new words in one call and deal its ids out by their places."""
        spelled = [w.decode() for w in words]
        starts = np.cumsum([0] + [len(w) + 1 for w in spelled])
        found = self._tokenizer.encode(" ".join(spelled), add_special_tokens=False)
        places = np.array([start for start, _ in found.offsets], np.int64)
        cuts = np.searchsorted(places, starts).tolist()
        ids = np.array(found.ids, "<u4").tobytes()
        self._known.update((w, ids[4 * a:4 * b]) for w, a, b in zip(words, cuts, cuts[1:]))


def _pack(tokenizer: str, length: int, end: int):
    def run(batches: Batches) -> Batches:
        from pyspark import TaskContext

        encode, last = WordEncoder(tokenizer), np.array([end], "<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 33
        waiting: list[tuple] = []
        names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]

        def cut(size: int, pieces: list[tuple]) -> tuple[list[tuple], list[tuple]]:
            """One sequence of ``size`` tokens from the front of ``pieces``, and the rest."""
            out, offset = [], 0
            for k, (doc, start, ids, total) in enumerate(pieces):
                n = min(len(ids) // 4, size - offset)
                out.append((doc, start, n, ids[:4 * n], total, sequence, offset))
                offset += n
                if offset == size:
                    rest = [(doc, start + n, ids[4 * n:], total)] if 4 * n < len(ids) else []
                    return out, rest + pieces[k + 1:]
            raise AssertionError("fewer tokens than the sequence takes")

        def table(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

        held = 0
        for batch in batches:
            rows, size = [], 0
            for doc, text in zip(batch.column("doc_id").to_pylist(), texts(batch)):
                ids = encode(text) + last
                waiting.append((doc, 0, ids, len(ids) // 4))
                held += len(ids) // 4
                while held >= length:
                    done, waiting = cut(length, waiting)
                    rows += done
                    held -= length
                    sequence += 1
                    size += length
                if size > YIELDED:
                    yield table(rows)
                    rows, size = [], 0
            if rows:
                yield table(rows)
        rows = []
        while held:
            size = 1 << held.bit_length() - 1
            done, waiting = cut(size, waiting)
            rows += done
            held -= size
            sequence += 1
        if rows:
            yield table(rows)

    return run


def pack_documents(documents: DataFrame, tokenizer: str, end: int, length: int = LENGTH) -> DataFrame:
    """Pieces of sequences of ``length`` tokens, with neighbours of similar words.

    ``tokenizer`` is the path of a tokenizer file, ``end`` the id that closes a
    document. Returns one row for each piece: ``doc_id``, ``start`` (its
    document's ids before it), ``length``, ``ids`` (little-endian 32-bit
    integers), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.
    """
    bound_batches(documents.sparkSession)
    keyed = documents.select("doc_id", "text").withColumn("key", _text_keys()("text"))
    ranges = keyed.repartitionByRange("key", "doc_id").sortWithinPartitions("key", "doc_id", "text")
    return ranges.select("doc_id", "text").mapInArrow(
        _pack(Path(tokenizer).read_text(), length, end),
        "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def digest(pieces: DataFrame) -> DataFrame:
    """The pieces with a CRC-32 in place of their ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
