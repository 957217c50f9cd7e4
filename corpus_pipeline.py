"""Prepare a text corpus for training, stage by stage.

Each stage takes the documents that the one before kept, and its result is
written as Parquet before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parkledger.llm.languages import in_known_language
from parkledger.llm.leaks import without_leaks
from parkledger.llm.near_copies import without_near_copies
from parkledger.llm.pieces import encoded_documents
from parkledger.llm.pseudonyms import pseudonymised
from parkledger.llm.runtime import stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents whose language is not recognised."""
    return in_known_language(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return without_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return without_leaks(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace personal data by pseudonyms of the same format."""
    return pseudonymised(docs)


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Turn the texts into token ids."""
    return encoded_documents(docs)


STAGES = [
    ("language ID", keep_known_languages),
    ("near duplicates", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", replace_personal_data),
    ("tokens", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents below `source_dir`."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.lower().replace(" ", "-"))
    return docs
