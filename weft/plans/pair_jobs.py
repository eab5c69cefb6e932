"""Secondary sorts over two-token lines (``pair_lines``).

``kind = 'int'`` lines hold two integers, ``kind = 'text'`` lines an integer
and a word.  Rows are grouped by the first value and ordered within each group
by the second.  Equal rows have no defined order; ties are broken by
``line_id`` so positions are reproducible.  Where no output folder is given, a
job writes to a fresh one under the checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.functions.keys import int_key_is_valid, parse_int_key
from weft.functions.text import utf16_length
from weft.operators import ordering
from weft.session import scratch_path
from weft.sources.sinks import refuse_existing, write_grouped_text, write_kv_text
from weft.sources.tables import read_table
from weft.sources.text import parse_pair


def _pairs(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    rows = read_table(spark, data_dir, "pair_lines").where(F.col("kind") == kind).select("line_id", "line")
    return parse_pair(rows)


def int_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, line, first, second, valid`` of the non-blank integer pair lines.

    A missing second token reads as 0.  ``valid`` is false when either token is
    not a 32-bit integer.
    """
    p = _pairs(spark, data_dir, "int").where(F.col("n_tokens") > 0)
    second_ok = F.col("second_text").isNull() | int_key_is_valid(F.col("second_text"))
    second = F.when(F.col("second_text").isNull(), F.lit(0)).when(second_ok, parse_int_key(F.col("second_text")))
    return p.select(
        "line_id", "line", "first", second.cast("int").alias("second"),
        (F.col("first").isNotNull() & second_ok).alias("valid"),
    )


def text_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, line, first, second, valid`` of the non-blank integer-word lines.

    ``valid`` is false for a line without a second token or whose first token is
    not a 32-bit integer.
    """
    p = _pairs(spark, data_dir, "text").where(F.col("n_tokens") > 0)
    return p.select(
        "line_id", "line", "first", F.col("second_text").alias("second"),
        (F.col("first").isNotNull() & (F.col("n_tokens") >= 2)).alias("valid"),
    )


def _grouped(rows: DataFrame, order: list[Column], out_dir: str | None) -> DataFrame:
    positioned = ordering.with_group_position(rows, "first", [*order, F.asc("line_id")])
    write_grouped_text(positioned, "first", "second", [F.col("position")],
                       out_dir or scratch_path(rows.sparkSession, "groups-text"))
    return positioned.select("first", "position", "second")


def secondary_sort_int_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """``first, position, second``: integer pairs grouped by first, seconds ascending.

    Writes each group, headed by 48 hyphens, into a single output file.
    """
    rows = int_pairs(spark, data_dir).where("valid").select("line_id", "first", "second")
    return _grouped(rows, [F.col("second")], out_dir)


def secondary_sort_text_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            quarantine_dir: str | None = None) -> DataFrame:
    """``first, position, second``: words grouped by integer, in byte order.

    Lines lacking a second token are left out and written to ``quarantine_dir``
    as ``line_id<TAB>line``.
    """
    refuse_existing(spark, out_dir, quarantine_dir)
    parsed = text_pairs(spark, data_dir)
    rows = parsed.where("valid").select("line_id", "first", "second")
    write_kv_text(parsed.where(~F.col("valid")), "line_id", "line", quarantine_dir or scratch_path(spark, "quarantine"),
                  mode="errorifexists")
    return _grouped(rows, [F.col("second")], out_dir)


def secondary_sort_text_length_first(spark: SparkSession, data_dir: str,
                                     out_dir: str | None = None) -> DataFrame:
    """``first, position, second``: words grouped by integer, shortest first, then bytes."""
    rows = text_pairs(spark, data_dir).where("valid").select("line_id", "first", "second")
    return _grouped(rows, [utf16_length("second"), F.col("second")], out_dir)


def pair_line_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, line`` of integer-word lines with exactly one token."""
    return _pairs(spark, data_dir, "text").where(F.col("n_tokens") == 1).select("line_id", "line")


_TOKENS = """
    SELECT line_id, line, regexp_extract_all(line, '[^ \\t\\n\\r\\f]+') AS t
    FROM pair_lines WHERE kind = '{}'
"""

SECONDARY_SORT_INT_SQL = f"""
    SELECT first, CAST(row_number() OVER (PARTITION BY first ORDER BY second, line_id) AS BIGINT) AS position,
           second
    FROM (SELECT line_id, CAST(t[1] AS INTEGER) AS first, CAST(coalesce(t[2], '0') AS INTEGER) AS second
          FROM ({_TOKENS.format('int')}) WHERE len(t) > 0)
"""

SECONDARY_SORT_TEXT_SQL = f"""
    SELECT first, CAST(row_number() OVER (PARTITION BY first ORDER BY second, line_id) AS BIGINT) AS position,
           second
    FROM (SELECT line_id, CAST(t[1] AS INTEGER) AS first, t[2] AS second
          FROM ({_TOKENS.format('text')}) WHERE len(t) >= 2)
"""

SECONDARY_SORT_TEXT_LENGTH_FIRST_SQL = f"""
    SELECT first,
           CAST(row_number() OVER (
               PARTITION BY first
               ORDER BY length(second) + length(regexp_replace(second, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')),
                        second, line_id) AS BIGINT) AS position,
           second
    FROM (SELECT line_id, CAST(t[1] AS INTEGER) AS first, t[2] AS second
          FROM ({_TOKENS.format('text')}) WHERE len(t) >= 2)
"""

PAIR_LINE_VIOLATIONS_SQL = f"SELECT line_id, line FROM ({_TOKENS.format('text')}) WHERE len(t) = 1"
