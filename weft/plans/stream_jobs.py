"""Streaming jobs over the raw tables, run to the end of the available input.

Each job opens its table as a file stream, runs the query until every file
present at the start has been processed (``availableNow``), and returns the
result table as a DataFrame.  Given the same ``target`` and ``checkpoint``
folders, a job stopped at any point resumes where it left off; new files landing
in the table's folder are picked up by the next run.  Without them, a job uses
fresh folders under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from weft.operators.growing import joined_components
from weft.session import scratch_path
from weft.sources.tables import SCHEMAS, read_stream_table
from weft.streaming import jobs as S

WORD_COUNT_SCHEMA = StructType([StructField("word", StringType()), StructField("n", LongType())])
IN_DEGREE_SCHEMA = StructType([StructField("id", LongType()), StructField("degree", LongType())])
COMPONENT_SCHEMA = StructType([StructField("id", LongType()), StructField("component", LongType())])
EDGE_SCHEMA = StructType(
    [StructField("line_id", LongType()), StructField("src", LongType()), StructField("dst", LongType())]
)


def _places(spark: SparkSession, name: str, target: str | None, checkpoint: str | None) -> tuple[str, str]:
    if target and checkpoint:
        return target, checkpoint
    if target or checkpoint:
        raise ValueError("give both target and checkpoint, or neither")
    base = scratch_path(spark, name)
    return f"{base}/table", f"{base}/checkpoint"


def streaming_word_count(spark: SparkSession, data_dir: str, target: str | None = None,
                         checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """``word, n``: word counts kept current as corpus lines arrive."""
    target, checkpoint = _places(spark, "stream-word-count", target, checkpoint)
    lines = read_stream_table(spark, data_dir, "text_lines", max_files_per_trigger).select("line")
    S.write_changes(S.running_word_counts(lines), target, checkpoint)
    return S.read_merged(spark, target, WORD_COUNT_SCHEMA)


def streaming_in_degrees(spark: SparkSession, data_dir: str, target: str | None = None,
                         checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """``id, degree``: in-degrees kept current as links arrive, each link id counted once."""
    target, checkpoint = _places(spark, "stream-in-degrees", target, checkpoint)
    links = read_stream_table(spark, data_dir, "member_links", max_files_per_trigger)
    S.write_changes(S.running_in_degrees(links), target, checkpoint)
    return S.read_merged(spark, target, IN_DEGREE_SCHEMA)


def streaming_member_components(spark: SparkSession, data_dir: str, target: str | None = None,
                                checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """``id, component``: the smallest id in each linked member's component, kept current as links arrive.

    A batch compares only the components that its links join, so nothing starts over.
    """
    target, checkpoint = _places(spark, "stream-components", target, checkpoint)
    links = read_stream_table(spark, data_dir, "member_links", max_files_per_trigger).select("src", "dst")
    S.write_changes(links, target, checkpoint, schema=COMPONENT_SCHEMA, changes=joined_components)
    return S.read_merged(spark, target, COMPONENT_SCHEMA)


def streaming_link_upsert(spark: SparkSession, data_dir: str, target: str | None = None,
                          checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The link table, one row per ``link_id``, merged from arriving links."""
    target, checkpoint = _places(spark, "stream-links", target, checkpoint)
    links = read_stream_table(spark, data_dir, "member_links", max_files_per_trigger)
    S.append_to_table(S.new_links(links), target, checkpoint)
    return S.read_appended(spark, target, SCHEMAS["member_links"])


def streaming_edge_list_ingest(spark: SparkSession, data_dir: str, target: str | None = None,
                               checkpoint: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """``line_id, src, dst``: the edge table appended from arriving edge lines."""
    target, checkpoint = _places(spark, "stream-edges", target, checkpoint)
    lines = read_stream_table(spark, data_dir, "edge_lines", max_files_per_trigger)
    S.append_to_table(S.parsed_edges(lines), target, checkpoint)
    return S.read_appended(spark, target, EDGE_SCHEMA)
