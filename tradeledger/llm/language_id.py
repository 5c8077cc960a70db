"""Language identification by compression.

Each language has a Zstandard raw-content dictionary of sample texts. A text is
compressed with every dictionary in turn, and the language whose dictionary
gives the smallest result wins: it shares most words and endings with the text.

Texts are lower-cased and compressed in blocks of 2,000 bytes, each on its own, so that the
whole of a long text is judged by the dictionaries and not by its own earlier
lines. When the two smallest results are too close, the text is rejected.

Training uses a bounded sample: for each language, one document from each of
``BUCKETS`` hash buckets of ids, ``EXCERPT`` characters each, from a hashed place
anywhere in the text.

Defined results: a NULL text or one without a letter is ``und``, rejected, with
score 0; languages with NULL names are not learned; with no labelled document
every text is ``und``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeledger.llm.common import bound_batches

BUCKETS = 48
EXCERPT = 500
BLOCK = 2000
MARGIN = 0.002
RESULT = pa.struct([("lang_pred", pa.string()), ("score", pa.float64()), ("accepted", pa.bool_())])


def train_dictionaries(labelled: DataFrame, buckets: int = BUCKETS, excerpt: int = EXCERPT) -> dict[str, bytes]:
    """Sample text of every language in ``labelled`` (``doc_id``, ``text``, ``lang``).

    The document of a bucket is the one with the smallest hash, found by a
    grouped minimum; at most ``buckets`` excerpts a language reach the driver.
    """
    rows = labelled.filter("lang is not null and text is not null").select(
        "lang", "doc_id", F.xxhash64("doc_id").alias("order"))
    chosen = rows.groupBy("lang", F.pmod("order", F.lit(buckets)).alias("bucket")).agg(
        F.min(F.struct("order", "doc_id")).alias("pick")).select("lang", "pick.doc_id")
    places = F.greatest(F.length("text") - excerpt + 1, F.lit(1))
    start = (F.pmod(F.xxhash64("doc_id", F.lit("excerpt")), places) + 1).cast("int")
    sample = (labelled.join(F.broadcast(chosen), ["lang", "doc_id"])
              .select("lang", "doc_id", F.lower(F.substring("text", start, F.lit(excerpt))).alias("text"))
              .distinct().collect())
    found: dict[str, list[str]] = {}
    for row in sorted(sample):
        found.setdefault(row.lang, []).append(row.text)
    return {lang: "\n".join(parts).encode() for lang, parts in found.items()}


def _classifier(dictionaries: dict[str, bytes], margin: float):
    """A function from letter-bearing texts to language, score and acceptance."""
    names = sorted(dictionaries)
    coders: list[zstandard.ZstdCompressor] = []

    def judge(text: bytes | None) -> tuple[str, float, bool]:
        if text is None or not names:
            return "und", 0.0, False
        blocks = [text[i:i + BLOCK] for i in range(0, len(text), BLOCK)]
        sizes = np.array([sum(len(c.compress(b)) for b in blocks) for c in coders], float)
        order = sizes.argsort(kind="stable")
        lead = 1.0 if len(names) == 1 else 1 - sizes[order[0]] / sizes[order[1]]
        return names[order[0]], float(lead / (lead + margin)), bool(lead >= margin)

    def classify(column: pa.Array) -> pa.Array:
        if not coders:
            coders.extend(zstandard.ZstdCompressor(
                level=6, write_content_size=False, write_dict_id=False,
                dict_data=zstandard.ZstdCompressionDict(dictionaries[n], dict_type=zstandard.DICT_TYPE_RAWCONTENT))
                for n in names)
        found = [judge(t) for t in column.cast(pa.binary()).to_pylist()]
        return pa.array([dict(zip(("lang_pred", "score", "accepted"), f)) for f in found], RESULT)

    return F.arrow_udf(classify, "lang_pred string, score double, accepted boolean")


def identify_language(documents: DataFrame, dictionaries: dict[str, bytes], margin: float = MARGIN) -> DataFrame:
    """Whole rows of ``documents`` as ``row``, with the language of their text.

    Adds ``lang_pred``, ``score`` and ``accepted``. ``score`` grows with the
    margin between the two smallest sizes, from 0 at a tie to 1; ``accepted`` is
    false where the smallest size is not at least ``margin`` below the next, as a
    share of it.
    """
    bound_batches(documents.sparkSession)
    letters = F.when(F.col("text").rlike(r"\p{L}"), F.lower("text"))
    found = documents.select(F.struct("*").alias("row"), _classifier(dictionaries, margin)(letters).alias("found"))
    return found.select("row", "found.*")
