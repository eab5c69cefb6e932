"""Text sinks: ``key<TAB>value`` part files, hyphen-headed groups, plain lines.

A sink either replaces earlier output (``mode='overwrite'``) or refuses to run
when the output folder exists (``mode='errorifexists'``), as a job requires.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

GROUP_HEADER = "-" * 48


def _as_text(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.cast("string"), F.lit(""))


def refuse_existing(spark: SparkSession, *paths: str | None) -> None:
    """Raise ``FileExistsError`` if one of the output folders exists, before any work is done."""
    for path in filter(None, paths):
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        if folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
            raise FileExistsError(f"the output folder {path} already exists")


def write_kv_text(
    df: DataFrame,
    key: Column | str,
    value: Column | str,
    path: str,
    mode: str = "errorifexists",
    compression: str = "none",
) -> None:
    """Write ``key<TAB>value`` lines, one part file per partition.

    The partitioning and any order within partitions are kept, so a frame that
    is range-partitioned and sorted gives files whose name order continues the
    global order.
    """
    line = F.concat_ws("\t", _as_text(key), _as_text(value))
    df.select(line.alias("value")).write.mode(mode).text(path, compression=compression)


def write_text_lines(
    df: DataFrame, value: Column | str, path: str, single_file: bool = False, mode: str = "errorifexists"
) -> None:
    """Write one value per line; ``single_file`` funnels the lines into one file."""
    out = df.select(_as_text(value).alias("value"))
    if single_file:
        out = out.coalesce(1)
    out.write.mode(mode).text(path)


def write_grouped_text(
    df: DataFrame,
    group: str,
    value: str,
    order: list[Column],
    path: str,
    mode: str = "errorifexists",
    partitions: int | None = None,
) -> None:
    """Write groups of ``group<TAB>value`` lines, each after a line of 48 hyphens.

    All rows of one group land in one file: the frame is hash-partitioned on
    ``group`` and sorted within partitions by ``(group, header first, *order)``.
    The sort spills to disk, so a hot group streams through its task rather than
    being held in memory.
    """
    data = df.select(
        F.col(group).alias("_g"),
        F.lit(1).alias("_is_data"),
        *[o.alias(f"_o{i}") for i, o in enumerate(order)],
        F.concat_ws("\t", _as_text(group), _as_text(value)).alias("_line"),
    )
    headers = df.select(F.col(group).alias("_g")).distinct().select(
        "_g",
        F.lit(0).alias("_is_data"),
        *[F.lit(None).cast(data.schema[f"_o{i}"].dataType).alias(f"_o{i}") for i in range(len(order))],
        F.lit(GROUP_HEADER).alias("_line"),
    )
    rows = data.unionByName(headers)
    rows = rows.repartition(partitions, "_g") if partitions else rows.repartition("_g")
    sort_cols = ["_g", "_is_data"] + [f"_o{i}" for i in range(len(order))]
    rows.sortWithinPartitions(*sort_cols).select(F.col("_line").alias("value")).write.mode(mode).text(path)
