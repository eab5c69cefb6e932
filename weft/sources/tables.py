"""Readers for the raw input tables, each with a declared schema.

Declaring the schema keeps reads cheap (no inference pass over the files) and
fails fast when a landed file does not have the expected shape.  Only the
columns a job selects are read from Parquet: Catalyst prunes the rest.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, StructType] = {
    "text_lines": _schema(
        ("line_id", LongType()),
        ("file_path", StringType()),
        ("line_no", IntegerType()),
        ("line", StringType()),
        ("written_at", TimestampType()),
    ),
    "keyed_lines": _schema(
        ("line_id", LongType()),
        ("dataset", StringType()),
        ("file_path", StringType()),
        ("line", StringType()),
    ),
    "pair_lines": _schema(
        ("line_id", LongType()),
        ("kind", StringType()),
        ("file_path", StringType()),
        ("line", StringType()),
    ),
    "members": _schema(
        ("member_id", LongType()),
        ("name", StringType()),
        ("age", IntegerType()),
        ("role", StringType()),
        ("score", DoubleType()),
        ("joined_at", TimestampType()),
    ),
    "member_links": _schema(
        ("link_id", LongType()),
        ("src", LongType()),
        ("dst", LongType()),
        ("weight", IntegerType()),
        ("relation", StringType()),
        ("created_at", TimestampType()),
    ),
    "score_updates": _schema(
        ("update_id", LongType()),
        ("member_id", LongType()),
        ("amount", DoubleType()),
        ("source", StringType()),
        ("recorded_at", TimestampType()),
    ),
    "edge_lines": _schema(
        ("line_id", LongType()),
        ("file_path", StringType()),
        ("line", StringType()),
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir``: ``<data_dir>/<name>.parquet``.

    The location may be a single Parquet file or a directory of part files.
    """
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None
):
    """Open one input table as a file stream with its declared schema.

    New Parquet files landing in the table's folder become new micro-batches,
    oldest first.  A table stored as a single file is streamed from its parent
    folder, filtered to that file name.
    """
    path = table_path(data_dir, name)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return reader.option("pathGlobFilter", hpath.getName()).parquet(hpath.getParent().toString())
    return reader.parquet(path)
