"""Restartable Structured Streaming jobs: transformations and their sinks.

The transformations take a streaming DataFrame and return one; the sinks start
the query.  Progress (source offsets) and operator state live in the query's
checkpoint folder, so a stopped or failed job resumes where it left off:

- Appends go to Spark's Parquet file sink.  It records each batch's files in
  a commit log next to the data, so a batch replayed after a failure is never
  written twice and a reader sees only committed files.
- Running aggregates keep their totals in the state store.  After every batch
  they write only the rows that changed; readers merge them, and now and then
  the writer does.  A replayed batch overwrites its own rows.

For large state (every link id ever seen), run the session with the RocksDB
state store (``spark.sql.streaming.stateStore.providerClass`` set to
``org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider``)
so state is kept on local disk and in the checkpoint, not in executor memory.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from weft.operators.text_stats import words
from weft.session import materialize, release
from weft.sources.text import number_lines, parse_edge_lines

VERSION_PREFIX = "version="

# Names the checkpoint that a table belongs to; readers skip files that start with an underscore.
OWNER_FILE = "_checkpoint_id"


# ---------------------------------------------------------------------------
# Transformations
# ---------------------------------------------------------------------------


def running_word_counts(lines: DataFrame, text: str = "line") -> DataFrame:
    """``word, n``: running counts of lower-cased ASCII alphanumeric words."""
    return words(lines, text).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def running_in_degrees(links: DataFrame) -> DataFrame:
    """``id, degree``: distinct ``link_id`` per ``dst``; a re-delivered link counts once.

    The ids already seen are kept in the state store, so a copy arriving in a
    later batch is dropped too.
    """
    firsts = links.select("link_id", "dst").dropDuplicates(["link_id"])
    return firsts.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("degree"))


def new_links(links: DataFrame) -> DataFrame:
    """Links whose ``link_id`` has not arrived before: the rows to insert."""
    return links.dropDuplicates(["link_id"])


def parsed_edges(lines: DataFrame) -> DataFrame:
    """``line_id, src, dst`` of the edge lines; comment and empty lines give no row."""
    return parse_edge_lines(lines.select("line_id", "line")).select("line_id", "src", "dst")


# ---------------------------------------------------------------------------
# Sinks
# ---------------------------------------------------------------------------


def _run(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
    return query


def append_to_table(stream: DataFrame, target: str, checkpoint: str, available_now: bool = True,
                    wait: bool = True) -> StreamingQuery:
    """Append every batch to the Parquet table at ``target``, exactly once.

    A table belongs to the checkpoint it was written with.  Another checkpoint
    numbers its own batches, and the sink would take them for batches it has, and
    skip their rows.  So the table keeps the checkpoint's id, and any other one
    is refused.
    """
    spark, root = stream.sparkSession, target.rstrip("/")
    fs, log = _hadoop_fs(spark, f"{root}/_spark_metadata")
    if fs.exists(log):
        owner, own = _text(spark, f"{root}/{OWNER_FILE}"), _text(spark, f"{checkpoint.rstrip('/')}/metadata")
        if own is None or (owner is not None and owner not in own):
            raise ValueError(f"{target} was written with another checkpoint than {checkpoint}: use that one, or a new table")
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start(target)
    fs, owner_file = _hadoop_fs(spark, f"{root}/{OWNER_FILE}")
    out = fs.create(owner_file, True)
    out.write(bytearray(str(query.id).encode()))
    out.close()
    return _run(query, wait)


def _text(spark: SparkSession, path: str) -> str | None:
    """The content of a small file, or None without one."""
    fs, file = _hadoop_fs(spark, path)
    if not fs.exists(file):
        return None
    data = fs.open(file)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(data, "UTF-8")
    finally:
        data.close()


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _versions(spark: SparkSession, folder: str) -> dict[int, str]:
    """The complete ``version=<batch>`` folders under ``folder``, by batch id."""
    fs, root = _hadoop_fs(spark, folder)
    found = {}
    for status in fs.listStatus(root) if fs.exists(root) else ():
        name, path = status.getPath().getName(), status.getPath()
        if name.startswith(VERSION_PREFIX) and fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")):
            found[int(name[len(VERSION_PREFIX):])] = path.toString()
    return found


def write_changes(stream: DataFrame, target: str, checkpoint: str, compact_every: int = 20, available_now: bool = True,
                  wait: bool = True, schema: StructType | None = None,
                  changes: Callable[[DataFrame, DataFrame], DataFrame] | None = None) -> StreamingQuery:
    """Keep a running result at ``target``: after every batch, write only the rows that changed.

    The stream itself gives the changed rows.  Or ``changes(result, batch)``
    makes them from the result before the batch, which has ``schema``, and from
    the batch; it returns a frame written by :func:`materialize`.

    They go to ``changes/version=<batch>``.  Every ``compact_every`` batches the
    whole result is written to ``whole/version=<batch>``, so a reader has few
    folders to merge.  A replayed batch overwrites its own folders and merges the
    same earlier ones, so nothing counts twice.  What a merge made superfluous is
    removed at the next one, if this run wrote it.
    """
    spark, root = stream.sparkSession, target.rstrip("/")
    schema = schema or stream.schema
    key = schema.names[0]
    written: list[tuple[int, str]] = []

    def save(batch: DataFrame, batch_id: int) -> None:
        path = f"{root}/changes/{VERSION_PREFIX}{batch_id}"
        if changes is None:
            batch.write.mode("overwrite").parquet(path)
        else:
            # Read back by the caller's session: a stream's own one plans without adaptive execution, which splits hubs.
            arrived = materialize(batch, "arrived")
            rows = changes(_merged(spark, root, schema, key, batch_id - 1), spark.read.schema(arrived.schema).parquet(*arrived.inputFiles()))
            rows.write.mode("overwrite").parquet(path)
            release(arrived, rows)
        written.append((batch_id, path))
        if (batch_id + 1) % compact_every:
            return
        merged = max((v for v in _versions(spark, f"{root}/whole") if v < batch_id), default=-1)
        path = f"{root}/whole/{VERSION_PREFIX}{batch_id}"
        _merged(spark, root, schema, key, batch_id).write.mode("overwrite").parquet(path)
        for old in [w for w in written if w[0] < merged or (w[0] == merged and "/changes/" in w[1])]:
            fs, folder = _hadoop_fs(spark, old[1])
            fs.delete(folder, True)
            written.remove(old)
        written.append((batch_id, path))

    writer = stream.writeStream.outputMode("update").foreachBatch(save).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return _run(writer.start(), wait)


def _merged(spark: SparkSession, root: str, schema: StructType, key: str, last: int | None = None) -> DataFrame:
    """The result up to batch ``last``, from the newest whole table before it and the changes since."""
    whole = {v: p for v, p in _versions(spark, f"{root}/whole").items() if last is None or v < last}
    base = max(whole, default=-1)
    changes = {v: p for v, p in _versions(spark, f"{root}/changes").items() if v > base and (last is None or v <= last)}
    dated = StructType([*schema, StructField("version", LongType())])
    parts = []
    if whole:
        parts.append(spark.read.schema(schema).parquet(whole[base]).withColumn("version", F.lit(base).cast("long")))
    if changes:
        parts.append(spark.read.schema(dated).option("basePath", f"{root}/changes").parquet(*changes.values()))
    if not parts:
        return spark.createDataFrame([], schema)
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    values = F.struct(*[c for c in schema.names if c != key])
    return rows.groupBy(key).agg(F.max_by(values, "version").alias("_row")).select(key, "_row.*").select(*schema.names)


def read_merged(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """The current result that :func:`write_changes` keeps at ``target``, by its first column; empty when there is none yet."""
    return _merged(spark, target.rstrip("/"), schema, schema.names[0])


def read_appended(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """The committed rows of a table written by :func:`append_to_table`."""
    fs, root = _hadoop_fs(spark, target)
    if not fs.exists(root):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(target)


LINES = StructType([StructField("file_path", StringType()), StructField("line_no", LongType()), StructField("line", StringType())])


def take_in_text_files(spark: SparkSession, folder: str, target: str, checkpoint: str, named_by: str | None = None) -> DataFrame:
    """Add the files of ``folder`` that are new since the last run to the table of lines at ``target``, and return the table.

    ``file_path, line_no, line``: a line ends at LF, CR or CR LF, and empty
    lines count.  A file is named by its URI, or where every file has a
    subfolder ``<named_by>=<name>`` of its own, by that name.  Files are taken in
    whole and once: put them into the folder complete, and don't change them.
    A run that was stopped repeats its last files in the same place.
    """
    root = target.rstrip("/")
    reader = spark.readStream.option("maxFileAge", "36500d")  # an old file that arrives late is new all the same
    if named_by:
        reader = reader.schema(f"value string, `{named_by}` string")
    name = F.col(named_by) if named_by else F.col("_metadata.file_path")
    lines = reader.text(folder).select(
        name.alias("file_path"), F.col("_metadata.file_block_start").alias("block_start"), F.col("value").alias("line"))

    def save(batch: DataFrame, batch_id: int) -> None:
        numbered = number_lines(batch)
        numbered.write.mode("overwrite").parquet(f"{root}/{VERSION_PREFIX}{batch_id}")
        release(numbered)

    _run(lines.writeStream.foreachBatch(save).option("checkpointLocation", checkpoint).trigger(availableNow=True).start(), True)
    written = _versions(spark, root).values()
    return spark.read.schema(LINES).parquet(*written) if written else spark.createDataFrame([], LINES)
