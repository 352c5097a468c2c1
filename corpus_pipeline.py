"""The corpus pipeline: from crawled documents to token ids for training.

Each stage reads what the one before it stored and returns the documents it keeps, with their
columns; the last returns the token ids.  Run it with run(spark, tables_dir), where the folder
holds documents.parquet and benchmark.parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carousel_analytics.llm import byte_bpe, decontamination, near_duplicates, personal_data, quality_rules
from carousel_analytics.llm.storage import stored, table


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops the documents that the quality rules reject."""
    return quality_rules.keep_good_documents(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops the documents that hold a benchmark passage."""
    return decontamination.drop_contaminated(docs, table(spark, tables_dir, "benchmark"))


def without_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces personal data in the texts by its kind."""
    return personal_data.mask(docs)


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encodes the texts; one row of ids for each document, with digests of the ids and their text."""
    return byte_bpe.encode_and_verify(docs, byte_bpe.default_ranks(), keep_ids=True)


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", one_of_each),
    ("benchmark decontamination", without_benchmarks),
    ("personal data", without_personal_data),
    ("token ids", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; each result is stored before the next stage reads it."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
