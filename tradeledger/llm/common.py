"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tradeledger.session import new_work_dir

NO_ID = 2**63 - 1
U64 = np.uint64


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` in ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def bound_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Pass at most ``rows`` rows at a time to Python.

    The default of 10,000 suits rows of numbers; with whole texts it takes too
    much of a worker's memory. A lower setting stays as it is.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= rows:
        spark.conf.set(key, str(rows))


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    This cuts the lineage: later steps read finished files, and a lost executor
    does not repeat the work before this point.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold_of(doc_id: Column, n: int) -> Column:
    """``crc32`` of the id as text, modulo ``n``; -1 for a NULL id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % n, F.lit(-1))


def texts(batch: pa.RecordBatch, name: str = "text") -> list[bytes]:
    """The texts of a batch as UTF-8 bytes, NULL as empty."""
    return [t or b"" for t in batch.column(name).cast(pa.binary()).to_pylist()]


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and leave every other character as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def word_hashes(text: bytes) -> np.ndarray:
    """64-bit hash of each word; words are separated by ASCII white space.

    ``bytes.split`` separates at exactly U+0020 and U+0009 to U+000D.
    """
    words = text.split()
    return np.fromiter(map(xxh3_64_intdigest, words), U64, len(words))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them may be used alone."""
    h = (h ^ (h >> U64(32))) * U64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> U64(32))) * U64(0xD6E8FEB86659FD93)
    return h ^ (h >> U64(32))


class RollingHash:
    """Rabin-Karp hashes of fixed-length runs of word hashes, modulo 2**64.

    A run's hash is the sum of word hash times base**(its place in the run), so
    all runs of a text follow from one running sum. Words are already hashed to
    64 bits, which makes the low bits as good as the high ones.
    """

    BASE = 0x9E3779B97F4A7C15
    INVERSE = pow(BASE, -1, 2**64)

    def __init__(self) -> None:
        self._up = self._down = np.ones(1, U64)

    def __call__(self, words: np.ndarray, length: int) -> np.ndarray:
        n = len(words)
        if n < length:
            return np.empty(0, U64)
        if len(self._up) < n + 1:
            self._up, self._down = (
                np.multiply.accumulate(np.r_[U64(1), np.full(2 * n, b, U64)])
                for b in (self.BASE, self.INVERSE))
        total = np.zeros(n + 1, U64)
        np.cumsum(words * self._up[:n], out=total[1:])
        return mix((total[length:] - total[:-length]) * self._down[:n - length + 1])


def list_array(lists: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    """An Arrow list column from one numpy array per row."""
    offsets = np.zeros(len(lists) + 1, np.int32)
    np.cumsum([len(x) for x in lists], out=offsets[1:])
    values = np.concatenate(lists) if lists else np.empty(0)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))


Batches = Iterator[pa.RecordBatch]
