"""From raw documents to packed training sequences.

``STAGES`` names the stages in order.  Each takes ``(spark, docs, tables_dir)``
and works on all documents that the stage before it kept; ``run`` applies them
to the stored documents and keeps every stage's result in the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.llm import packing, pii, quality, queries, rules, simhash
from loglens.llm.workers import stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops the documents that the learned quality score rejects."""
    return quality.keep_good(docs, quality.fit(docs, queries.table(spark, tables_dir, "labels")))


def keep_passing_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops the documents that fail the current policy of quality rules."""
    return rules.keep_passing(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return simhash.drop_near_duplicates(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces personal data, and words that give it away, in every text."""
    return pii.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packs the documents' tokens into training sequences."""
    return packing.pack_documents(docs, queries.vocabulary())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("quality rules", keep_passing_rules),
    ("near duplicates", drop_near_copies),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed pieces of the documents that all stages keep."""
    docs = queries.table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
