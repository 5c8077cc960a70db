"""Document fingerprints from terms of medium rarity (I-Match).

Terms that stand in almost every document or in very few say little about what
a text is. The *lexicon* holds the terms whose inverse document frequency lies
in a band. A fingerprint hashes a text's distinct lexicon terms, once for each
of several randomised parts of the lexicon. Edits change some parts and leave
others, so the share of equal parts tells how alike two texts are. Each draw
splits the lexicon into parts of one half, one quarter and so on: whatever a
text's length, some parts hold about one of its terms, and those are compared.

Document frequencies cover the whole corpus. A lexicon has at most ``MAX_TERMS``
terms, since the lower edge of the band is at least the number of distinct terms
of all documents divided by ``MAX_TERMS``; only then does it travel with tasks.

Defined results: a NULL text is empty, and its fingerprint is that of no terms;
a text without lexicon terms is fingerprinted by all of its terms; equal texts
have equal fingerprints.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeledger.llm.common import U64, Batches, bound_batches, mix, texts, word_hashes

RARE, COMMON = 0.001, 0.05
MAX_TERMS = 1_000_000
SIZES, DRAWS = 12, 12
DIGITS = 4
COMPARED = 36


def _terms(text: bytes) -> np.ndarray:
    return np.unique(word_hashes(text.lower()))


def _frequencies(batches: Batches) -> Batches:
    """In how many documents of a batch each term stands."""
    for batch in batches:
        found = [_terms(t) for t in texts(batch)]
        term, n = np.unique(np.concatenate([np.empty(0, U64), *found]), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(term.view(np.int64)), pa.array(n)], names=["term", "n"])


def build_lexicon(documents: DataFrame, rare: float = RARE, common: float = COMMON) -> np.ndarray:
    """Sorted hashes of the terms in between ``rare`` and ``common`` of all documents."""
    bound_batches(documents.sparkSession)
    frequencies = (documents.select("text").mapInArrow(_frequencies, "term long, n long")
                   .groupBy("term").agg(F.sum("n").alias("n"))).persist()
    try:
        n_documents, total = documents.count(), frequencies.agg(F.sum("n")).first()[0] or 0
        low = max(2, ceil(rare * n_documents), ceil(total / MAX_TERMS))
        terms = frequencies.filter(F.col("n").between(low, max(low, int(common * n_documents)))).select("term")
        return np.sort(terms.toArrow()["term"].to_numpy().view(U64))
    finally:
        frequencies.unpersist()


def fingerprint(lexicon: np.ndarray):
    """A function of a text column that gives fingerprints as hexadecimal text.

    Each part of the fingerprint has ``DIGITS`` digits, all 0 if it has no term.
    """
    seeds = np.random.default_rng(3).integers(0, 2**63, (DRAWS, 1), U64)
    limits = (U64(2**63) >> np.arange(-1, SIZES, dtype=np.int64).clip(0).astype(U64))[:, None, None]
    limits[0] = U64(2**64 - 1)

    def one(text: bytes | None) -> str:
        terms = _terms(text or b"")
        if len(lexicon):
            at = np.minimum(np.searchsorted(lexicon, terms), len(lexicon) - 1)
            inside = terms[lexicon[at] == terms]
            terms = inside if len(inside) else terms
        drawn = mix(terms[None] ^ seeds)
        inside = (drawn[None] < limits[:-1]) & (drawn[None] >= limits[1:])
        sums = np.where(inside, mix(drawn + U64(1))[None], U64(0)).sum(-1, dtype=U64)
        return (mix(sums) >> U64(64 - 4 * DIGITS)).astype(">u2").tobytes().hex()

    def many(column: pa.Array) -> pa.Array:
        return pa.array([one(t) for t in column.cast(pa.binary()).to_pylist()], pa.string())

    return F.arrow_udf(many, "string")


def likeness(a: Column, b: Column) -> Column:
    """Share of equal parts among the smallest in which either text has a term.

    The ``COMPARED`` smallest such parts count; larger ones change with any edit.
    Equal fingerprints are fully alike, also those of texts without terms.
    """

    def alike(first: pa.Array, second: pa.Array) -> pa.Array:
        found = []
        for x, y in zip(first.to_pylist(), second.to_pylist()):
            left, right = (np.frombuffer(bytes.fromhex(t or ""), ">u2")[::-1] for t in (x, y))
            if x == y or len(left) != len(right):
                found.append(float(x == y))
                continue
            held = np.flatnonzero((left != 0) | (right != 0))[:COMPARED]
            found.append(float((left[held] == right[held]).mean()) if len(held) else 0.0)
        return pa.array(found, pa.float64())

    return F.arrow_udf(alike, "double")(a, b)
