"""The corpus operators applied to stored tables.

Each function takes ``(spark, tables_dir)`` and reads whole tables from
``{tables_dir}/{table}.parquet``.  The vocabularies of the encoders lie in the
folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import alignment, backoff, bpe, neighbours, packing, pieces, pii, quality, rules, simhash


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def vocabulary() -> str:
    """The text of the word vocabulary's file."""
    return bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def piece_model() -> bytes:
    """The file of the piece vocabulary."""
    return pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(table(spark, tables_dir, "documents"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of what they decode to."""
    return bpe.digest_encodings(table(spark, tables_dir, "documents"), vocabulary())


def piece_encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same with the vocabulary of pieces, and how much of each text its pieces cover."""
    return pieces.digest_encodings(table(spark, tables_dir, "documents"), piece_model())


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte vocabulary and of the pieces lie over each other in every document."""
    bytewise = bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    aligned = alignment.align_documents(table(spark, tables_dir, "documents"), bytewise, piece_model(), digest=True)
    return aligned.withColumnRenamed("groups", "groups_sha256")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds personal data or words that give it away."""
    return pii.digest_spans(table(spark, tables_dir, "documents"))


def rule_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements and failed rules of every document, and whether it is kept."""
    entries = rules.ledger(table(spark, tables_dir, "documents"))
    return entries.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~rules.passes(F.col("failed"), "base")).alias("base_failed"),
        rules.passes(F.col("failed")).alias("kept"),
        "failed",
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document and its place in a training sequence."""
    return packing.pack_documents(table(spark, tables_dir, "documents"), vocabulary())


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels that are not held out."""
    docs = table(spark, tables_dir, "documents")
    model = quality.fit(docs, table(spark, tables_dir, "labels"))
    scored = quality.score_documents(docs, model, ["doc_id"])
    return scored.select(
        "doc_id",
        quality.is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"),
    )


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well a stupid-backoff model of the whole corpus predicts every document."""
    return backoff.score_documents(table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector."""
    return neighbours.nearest_vectors(table(spark, tables_dir, "embeddings"), lambda vec_id: vec_id % 100 == 0)
