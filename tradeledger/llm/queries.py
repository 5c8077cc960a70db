"""The text operators applied to the tables of a folder.

Every function takes ``(spark, folder)`` and works on all rows and whole texts.
Learned models hold out a share of the documents, chosen by a hash of the id.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeledger.llm import (
    dataset_manifest,
    embedding_dedup,
    language_id,
    language_model,
    line_quality,
    near_dedup,
    packing,
    personal_data,
    secret_scan,
    source_mixing,
    spelling_variants,
    substring_dedup,
)
from tradeledger.llm.common import fold_of, read_table, saved

TOKENIZER = "word_bpe_49k.json"
DOCUMENT_END = 2


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document; a tenth of them is held out of training."""
    documents = read_table(spark, folder, "documents")
    held_out = fold_of(F.col("doc_id"), 10) == 0
    scores = language_model.score_texts(documents, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds credentials."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    model = secret_scan.train_models(secret_scan.labelled_samples(documents))
    return secret_scan.digest(secret_scan.find_secrets(documents, model))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a third of them is held out of training."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = fold_of(F.col("doc_id"), 3) == 1
    dictionaries = language_id.train_dictionaries(documents.filter(~held_out))
    return (language_id.identify_language(documents.select("doc_id", "text"), dictionaries)
            .select("row.doc_id", "lang_pred", "score", "accepted").withColumn("held_out", held_out)
            .select("doc_id", "held_out", "lang_pred", "score", "accepted"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    documents = read_table(spark, folder, "documents")
    return near_dedup.digest(near_dedup.near_duplicate_groups(documents, shingle=3, percent=85))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without passages of 50 words or more that an earlier one holds."""
    return substring_dedup.digest(substring_dedup.remove_repeated_passages(read_table(spark, folder, "documents")))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources by weight takes from each document."""
    return source_mixing.digest(source_mixing.plan_mix(read_table(spark, folder, "documents"), ["doc_id"]))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a fifth of the labels is held out of training."""
    documents = read_table(spark, folder, "documents")
    labels = (read_table(spark, folder, "labels").filter(fold_of(F.col("doc_id"), 5) != 0)
              .select("doc_id", F.col("quality").cast("int").alias("label")))
    scores = line_quality.score_quality(documents, line_quality.train_quality(documents, labels))
    return scores.select("doc_id", (fold_of(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors linked by a cosine of at least 0.9, with an audit of the recall."""
    embeddings = read_table(spark, folder, "embeddings")
    result = embedding_dedup.saved(embedding_dedup.link_embeddings(embeddings), "linked-vectors")
    return result.withColumn("audited_recall", F.lit(embedding_dedup.audit_recall(embeddings, result)))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in training sequences of 4096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return packing.digest(packing.pack_documents(read_table(spark, folder, "documents"), tokenizer, DOCUMENT_END))


def dataset_manifest_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's proof of membership in the dataset, and whether it holds."""
    return dataset_manifest.check_documents(read_table(spark, folder, "documents"))


def spelling_forms(spark: SparkSession, folder: str) -> DataFrame:
    """Every frequent word with its near words and its usual spelling."""
    words = spelling_variants.count_words(read_table(spark, folder, "documents"))
    return spelling_variants.group_variants(saved(words, "vocabulary"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    tagger = personal_data.train_tagger(personal_data.labelled_spans(documents))
    return personal_data.digest(personal_data.find_personal_data(documents, tagger))
