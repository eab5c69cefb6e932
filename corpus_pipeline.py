"""Turn the raw ``documents`` table into packed training sequences, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame.  It is
written as Parquet and read back as the next stage's documents, so a failure
costs one stage, and each stage judges what the ones before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weft.llm.decontaminate import remove_benchmark_passages
from weft.llm.jaccard import keep_one_of_each
from weft.llm.packing import pack_documents
from weft.llm.quality import keep_good_documents
from weft.llm.repeats import remove_repeats
from weft.session import free_shuffles, materialize, release
from weft.sources.tables import table_path


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return keep_good_documents(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return keep_one_of_each(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document also has."""
    return remove_repeats(docs).select(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of benchmark items, and drop documents that are mostly such passages."""
    return remove_benchmark_passages(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def training_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 2048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", good_documents),
    ("near-duplicates", distinct_documents),
    ("repeated passages", without_repeats),
    ("benchmark passages", without_benchmark),
    ("packing", training_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``<data_dir>/documents.parquet`` and return the packed pieces."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for _, stage in STAGES:
        previous, docs = docs, materialize(stage(spark, docs, data_dir), "stage")
        release(previous)
        free_shuffles(spark)
    return docs
