"""Parsers that turn raw text lines into typed records, and raw text readers.

Every parser is a projection over a DataFrame with a string column, so it fuses
into the scan's code-generated stage and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from weft.functions.keys import (
    KEYLESS_INT_KEY,
    int_key_is_valid,
    parse_int_key,
    split_first_tab,
)
from weft.functions.text import whitespace_tokens
from weft.session import carry_folder, materialize

# Separators of an edge-list line: runs of space, tab, CR or FF.
EDGE_FIELD = r"[^ \t\r\f]+"


def read_text_files(
    spark: SparkSession, path: str, glob: str | None = None, recursive: bool = False
) -> DataFrame:
    """Read every line of a text file or directory as ``(file_path, line)``.

    ``file_path`` comes from the scan's hidden ``_metadata`` column, so it costs
    no extra pass.
    """
    reader = spark.read
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.text(path)
    return df.select(normalize_file_uri(F.col("_metadata.file_path")).alias("file_path"), F.col("value").alias("line"))


def number_lines(lines: DataFrame) -> DataFrame:
    """``file_path, line_no, line`` from a scan's ``file_path, block_start, line``; ``line_no`` counts from 1 in each file.

    A large file is read in blocks, by several tasks.  The lines are written
    once with their place in their task.  One row per block then tells how many
    lines of the file come before it, so no task ever needs a whole file.
    """
    placed = materialize(lines.withColumn("at", F.monotonically_increasing_id()), "lines")
    block = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    blocks = placed.groupBy("file_path", "block_start").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    blocks = blocks.withColumn("before", F.coalesce(F.sum("n").over(block), F.lit(0)))
    numbered = placed.join(blocks, ["file_path", "block_start"]).select(
        "file_path", (F.col("before") + F.col("at") - F.col("first") + 1).alias("line_no"), "line")
    return carry_folder(numbered, placed)


def normalize_file_uri(path: Column) -> Column:
    """``file:///x`` as ``file:/x``, the form a scan's ``_metadata.file_path`` takes."""
    return F.regexp_replace(path, r"^file:///", "file:/")


def list_files(spark: SparkSession, path: str, glob: str | None = None, recursive: bool = False) -> DataFrame:
    """``file_path`` of every file a text read of the same arguments sees, empty ones too.

    A scan produces no rows, not even a split, for an empty file, so the names
    come from the file index that Spark builds on the driver for every file
    scan.  Names starting with ``_`` or ``.`` are skipped, as by every file
    source.
    """
    reader = spark.read
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    names = reader.text(path).inputFiles()
    listed = spark.createDataFrame([(n,) for n in names], "file_path string")
    return listed.select(normalize_file_uri(F.col("file_path")).alias("file_path"))


def parse_kv(df: DataFrame, line: str = "line") -> DataFrame:
    """Add ``key`` and ``value``: the text before and after the first tab.

    A line with no tab is all key with value ``''``; further tabs stay in the
    value.
    """
    key, value, _ = split_first_tab(line)
    return df.withColumn("key", key).withColumn("value", value)


def parse_int_kv(df: DataFrame, line: str = "line") -> DataFrame:
    """Add ``key_text``, ``key`` (int), ``value`` and ``key_valid``.

    A line with no tab gets the smallest int as key and the whole line as value;
    it is valid.  A line with a tab is valid when its key text is a signed
    decimal that fits in 32 bits (leading zeros allowed, ``-0`` is 0).  Invalid
    lines have a null ``key`` and are meant for a quarantine.
    """
    key_text, value, has_tab = split_first_tab(line)
    valid = ~has_tab | int_key_is_valid(key_text)
    key = F.when(~has_tab, F.lit(KEYLESS_INT_KEY)).when(valid, parse_int_key(key_text))
    return (
        df.withColumn("key_text", F.when(has_tab, key_text))
        .withColumn("key", key.cast("int"))
        .withColumn("value", F.when(has_tab, value).otherwise(F.col(line)))
        .withColumn("key_valid", valid)
    )


def parse_pair(df: DataFrame, line: str = "line") -> DataFrame:
    """Add ``n_tokens``, ``first_text``, ``second_text`` and ``first`` (int).

    Tokens are whitespace-separated; tokens after the second are ignored.
    ``first`` is null when the first token is not a 32-bit integer.
    """
    tokens = whitespace_tokens(line)
    first_text = F.get(tokens, 0)
    first = F.when(int_key_is_valid(first_text), parse_int_key(first_text))
    return (
        df.withColumn("_tokens", tokens)
        .withColumn("n_tokens", F.size("_tokens"))
        .withColumn("first_text", F.get(F.col("_tokens"), 0))
        .withColumn("second_text", F.get(F.col("_tokens"), 1))
        .withColumn("first", first.cast("int"))
        .drop("_tokens")
    )


def parse_edge_lines(df: DataFrame, line: str = "line") -> DataFrame:
    """Parse ``src<sep>dst`` lines into ``src`` and ``dst`` (long).

    Empty lines and lines starting with ``#`` are skipped, as are lines without
    two integer fields; fields after the second are ignored.  Other columns of
    ``df`` are kept.
    """
    fields = F.regexp_extract_all(F.col(line), F.lit(EDGE_FIELD), 0)
    parsed = (
        df.where((F.col(line) != "") & ~F.col(line).startswith("#"))
        .withColumn("_f", fields)
        .withColumn("src", F.get(F.col("_f"), 0).try_cast("long"))
        .withColumn("dst", F.get(F.col("_f"), 1).try_cast("long"))
        .drop("_f")
    )
    return parsed.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
