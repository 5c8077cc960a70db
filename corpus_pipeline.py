"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame that is
written as Parquet and read again as the next stage's ``docs``. All stages but
the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tradeledger.llm import language_id, near_dedup, packing, secret_scan, source_mixing
from tradeledger.llm.common import read_table, saved
from tradeledger.llm.queries import DOCUMENT_END, TOKENIZER


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language compression cannot tell, or without letters."""
    found = language_id.identify_language(docs, language_id.train_dictionaries(docs))
    return found.filter("accepted").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group with at least 80 % equal five-word shingles."""
    return near_dedup.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts; every document stays."""
    model = secret_scan.train_models(secret_scan.labelled_samples(docs))
    return secret_scan.redact(secret_scan.find_secrets(docs, model))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Order and repeat documents so that the sources have their target weights."""
    return source_mixing.mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the documents into sequences of 4096 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), DOCUMENT_END)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
