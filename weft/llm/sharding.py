"""Deal rows into shards of exact size by a uniform shuffle.

A shuffle that sends every row to a random shard gives uneven shards.  Here the
number of rows that each part of the input sends to each shard is drawn first,
from the distribution that a uniform permutation of all rows would give
(multivariate hypergeometric).  Each part then permutes its rows and deals them
out by those numbers, and each shard permutes what it received.

The draw handles one row of counts per part, never the data; all else is SQL
expressions over rows that keep only their key.  Random numbers are hashes of
the row, so a task that is run again repeats its choice.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weft.session import materialize
from weft.sources.tables import table_path

PART_ROWS = 50_000


def exchange_counts(sizes: list[int], shards: int, seed: int) -> list[list[int]]:
    """How many rows each part sends to each shard, for shards whose sizes differ by one at most."""
    rng = np.random.default_rng(seed)
    total = sum(sizes)
    room = np.full(shards, total // shards) + (np.arange(shards) < total % shards)
    out = []
    for size in sizes:
        sent, left, need = [], int(room.sum()), size
        for r in room.tolist():  # one shard at a time: hypergeometric draws of the numbers still open
            n = int(rng.hypergeometric(r, left - r, need)) if need and r else 0
            sent.append(n)
            left, need = left - r, need - n
        out.append(sent)
        room = room - np.array(sent)
    return out


def _part(parts: int, seed: int, *row: Column) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), *row), F.lit(parts)).cast("int")


def shuffle_into_shards(rows: DataFrame, shards: int = 8, seed: int = 0) -> DataFrame:
    """``rows`` with ``shard`` and ``slot``: a uniform random order cut into shards of equal size.

    Shard sizes differ by one at most; ``slot`` runs from 0 without gaps in each
    shard.  The result depends on the rows and the seed alone, not on how the
    input is partitioned.  Give it the columns that identify a row, not its
    payload: it is written once and exchanged twice.  Rows may be equal or null;
    columns named ``shard`` or ``slot`` are replaced.
    """
    names = [c for c in rows.columns if c not in ("shard", "slot")]
    row = [F.col(f"r.`{c}`") for c in names]
    packed = rows.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("r"))
    parts = max(64, math.ceil(packed.count() / PART_ROWS))
    placed = materialize(packed.withColumn("part", _part(parts, seed, *row)), "parts")

    sizes = {r["part"]: r["count"] for r in placed.groupBy("part").count().collect()}
    sent = exchange_counts([sizes[p] for p in sorted(sizes)], shards, seed)
    # One row per part: for each shard, the position in the part where its rows end.
    ends = F.broadcast(rows.sparkSession.createDataFrame(
        [(p, np.cumsum(s).tolist()) for p, s in zip(sorted(sizes), sent)], "part int, ends array<long>"))
    order = F.row_number().over(Window.partitionBy("part").orderBy(F.xxhash64(F.lit(seed + 1), *row), *row))
    dealt = placed.withColumn("n", order).join(ends, "part").select(
        "r", F.size(F.filter("ends", lambda e: e < F.col("n"))).alias("shard"))

    # The second permutation: rows fall into strips at random, each strip is sorted at random by itself.
    dealt = materialize(dealt.withColumn("strip", _part(max(16, parts // shards), seed + 2, *row)), "dealt")
    before = F.sum("count").over(Window.partitionBy("shard").orderBy("strip")) - F.col("count")
    strips = F.broadcast(dealt.groupBy("shard", "strip").count().select("shard", "strip", before.alias("before")))
    inside = F.row_number().over(Window.partitionBy("shard", "strip").orderBy(F.xxhash64(F.lit(seed + 3), *row), *row))
    return dealt.withColumn("n", inside).join(strips, ["shard", "strip"]).select(
        *[c.alias(n) for c, n in zip(row, names)], "shard", (F.col("before") + F.col("n") - 1).cast("long").alias("slot"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document: its size and checksum, its shard and its place there."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(table_path(data_dir, "documents")).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shuffle_into_shards(docs).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                                            F.lit(None).cast("int").alias("grown_shard"))
