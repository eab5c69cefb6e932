"""Account for every raw line that the keyed, pair and edge-list jobs receive.

Those jobs leave out the lines they cannot parse.  This audit says how many of
them each file holds, and keeps the lines themselves for whoever mends the file.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.functions.keys import int_key_is_valid, split_first_tab
from weft.functions.text import whitespace_tokens
from weft.session import scratch_path
from weft.sources.tables import read_table


def _is_long(text: Column) -> Column:
    """True for an optional sign and ASCII digits that fit in 64 bits."""
    return text.rlike(r"^[+-]?[0-9]+\z") & text.try_cast("decimal(38,0)").between(F.lit(-(2**63)), F.lit(2**63 - 1))


def classified_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``source, file_path, line_id, line, outcome`` of every raw line: skipped, accepted or rejected.

    A null line is skipped.
    """
    line, tokens = F.col("line"), whitespace_tokens("line")
    first, second = F.get(tokens, 0), F.get(tokens, 1)
    key, _, has_tab = split_first_tab("line")
    rules = {  # table: lines to skip, lines to accept
        "edge_lines": ((line == "") | line.startswith("#"), _is_long(first) & _is_long(second)),
        "pair_lines": (F.size(tokens) == 0, F.when(F.col("kind") == "text", int_key_is_valid(first) & second.isNotNull())
                       .otherwise(int_key_is_valid(first) & (second.isNull() | int_key_is_valid(second)))),
        "keyed_lines": (F.lit(False), (F.col("dataset") != "numbers") | ~has_tab | int_key_is_valid(key)),
    }
    parts = [read_table(spark, data_dir, source).select(
        F.lit(source).alias("source"), "file_path", "line_id", "line",
        F.when(line.isNull() | skip, "skipped").when(F.coalesce(accept, F.lit(False)), "accepted")
        .otherwise("rejected").alias("outcome")) for source, (skip, accept) in rules.items()]
    return reduce(DataFrame.unionByName, parts)


def line_intake_audit_job(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """``source, file_path, lines, skipped, accepted, rejected``: one row per table and file.

    Writes every rejected line with its ``source, file_path`` and ``line_id`` as
    Parquet to ``quarantine_dir``, which must not exist yet, or else to a fresh
    folder under the checkpoint folder.
    """
    lines = classified_lines(spark, data_dir)
    rejected = lines.where("outcome = 'rejected'").drop("outcome")
    rejected.write.mode("errorifexists").parquet(quarantine_dir or scratch_path(spark, "quarantine"))
    return lines.groupBy("source", "file_path").agg(
        F.count(F.lit(1)).alias("lines"),
        *[F.count_if(F.col("outcome") == name).alias(name) for name in ("skipped", "accepted", "rejected")])


_INTEGER = "(regexp_full_match({0}, '[+-]?[0-9]+') AND TRY_CAST({0} AS {1}) IS NOT NULL)"

LINE_INTAKE_AUDIT_SQL = f"""
    WITH edges AS (SELECT *, regexp_extract_all(line, '[^ \\t\\n\\r\\f]+') AS t FROM edge_lines),
    pairs AS (SELECT *, regexp_extract_all(line, '[^ \\t\\n\\r\\f]+') AS t FROM pair_lines),
    keyed AS (SELECT *, split_part(line, chr(9), 1) AS k FROM keyed_lines),
    judged AS (
        SELECT 'edge_lines' AS source, file_path, line = '' OR starts_with(line, '#') AS skip,
               {_INTEGER.format('t[1]', 'BIGINT')} AND {_INTEGER.format('t[2]', 'BIGINT')} AS ok FROM edges
        UNION ALL
        SELECT 'pair_lines', file_path, len(t) = 0, {_INTEGER.format('t[1]', 'INTEGER')} AND
               CASE kind WHEN 'text' THEN len(t) > 1 ELSE len(t) = 1 OR {_INTEGER.format('t[2]', 'INTEGER')} END FROM pairs
        UNION ALL
        SELECT 'keyed_lines', file_path, false,
               dataset <> 'numbers' OR strpos(line, chr(9)) = 0 OR {_INTEGER.format('k', 'INTEGER')} FROM keyed)
    SELECT source, file_path, count(*)::BIGINT AS lines, count(*) FILTER (WHERE skip)::BIGINT AS skipped,
           count(*) FILTER (WHERE NOT skip AND ok)::BIGINT AS accepted,
           count(*) FILTER (WHERE NOT skip AND ok IS NOT TRUE)::BIGINT AS rejected
    FROM judged GROUP BY source, file_path
"""
