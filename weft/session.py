"""Session helpers: the reliable checkpoint folder and materialising frames.

Iterative jobs cut their lineage with reliable checkpoints written to the
shared folder named by ``spark.checkpoint.dir``.  The folder must be visible to
every executor (HDFS, S3, a cluster file system), so that a lost executor costs
a recomputation from the last checkpoint, not the job.
"""

from __future__ import annotations

import re
import uuid

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def machine_local(master: str, folder: str, default_fs: str) -> bool:
    """Whether ``folder`` is a different one on every machine: a local path, resolved against the default file system, on a cluster."""
    scheme = re.match(r"([a-z0-9+.-]+):", folder, re.IGNORECASE) or re.match("(file):", default_fs)
    return not re.match(r"local(\[|$)", master) and bool(scheme) and scheme[1].lower() == "file"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, registered with the SparkContext.

    Reads ``spark.checkpoint.dir`` (or a folder already set on the context).
    When neither is set, uses ``_checkpoints`` under the session's
    ``spark.sql.warehouse.dir``, the storage the session already shares with
    its executors.  On a cluster whose warehouse is a local folder there is no
    such storage, and the job is refused.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        try:
            configured = spark.conf.get(CHECKPOINT_CONF)
        except Exception:
            configured = None
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        if machine_local(sc.master, configured, sc._jsc.hadoopConfiguration().get("fs.defaultFS")):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder that all executors share; {configured} is local to each")
    sc.setCheckpointDir(configured)
    return sc._jsc.sc().getCheckpointDir().get()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path for ``name`` under the checkpoint folder."""
    base = checkpoint_dir(spark)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str = "round", **options: str) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint folder, with any writer ``options``, and read it back.

    This cuts the lineage like a reliable checkpoint, and it also resets the
    plan's size statistics to the written size.  (A checkpointed frame keeps the
    statistics of the plan it came from; in a loop of joins those estimates
    multiply round after round and Catalyst ends up spending its time on huge
    numbers.)  The written folder is on shared storage, so a lost executor
    costs a re-read, not a recomputation of earlier rounds.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("errorifexists").options(**options).parquet(path)
    return _remember(spark.read.parquet(path), path)


_WRITTEN_ATTR = "_weft_written_path"


def _remember(df: DataFrame, path: str) -> DataFrame:
    setattr(df, _WRITTEN_ATTR, path)
    return df


def carry_folder(df: DataFrame, source: DataFrame) -> DataFrame:
    """Mark ``df``, a projection of ``source``, as reading ``source``'s written folder.

    Releasing ``df`` then deletes that folder.
    """
    return _remember(df, getattr(source, _WRITTEN_ATTR, None))


def release(*frames: DataFrame | None) -> None:
    """Delete the folders that :func:`materialize` wrote for ``frames``.

    Only frames returned by :func:`materialize` in this process are affected;
    any other frame is ignored.  Call it once nothing still reads the frame:
    a loop releases a round after the next round has been written.
    """
    for df in frames:
        if df is None:
            continue
        path = getattr(df, _WRITTEN_ATTR, None)
        if path is None:
            continue
        setattr(df, _WRITTEN_ATTR, None)
        spark = df.sparkSession
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of plans that nothing refers to any more.

    It does so once the JVM has collected such a plan, which may take as long as
    there is free memory.  A job with large shuffles calls this between steps.
    """
    spark.sparkContext._jvm.System.gc()


def materialize_observed(df: DataFrame, name: str = "round", **metrics: Column) -> tuple[DataFrame, dict]:
    """:func:`materialize`, also returning aggregate ``metrics`` computed during the write.

    The metrics (for instance how many rows still need another round) come
    back with the write itself, so a loop needs no second job to decide
    whether to go on.
    """
    obs = Observation(f"{name}-{uuid.uuid4().hex}")
    observed = df.observe(obs, *[m.alias(k) for k, m in metrics.items()])
    spark = df.sparkSession
    path = scratch_path(spark, name)
    observed.write.mode("errorifexists").parquet(path)
    return _remember(spark.read.parquet(path), path), obs.get


def keep_partitioned(df: DataFrame, *cols: str) -> DataFrame:
    """Hash-partition ``df`` on ``cols`` once and keep it for reuse.

    For a table that stays the same through a loop (the edges): every round's
    join finds it already partitioned on the join key, so only the round's small
    frontier is exchanged.  The kept blocks spill to disk; blocks lost with an
    executor are recomputed from the table's short lineage.
    """
    return df.repartition(*cols).persist(StorageLevel.MEMORY_AND_DISK)
