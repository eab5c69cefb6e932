"""Write a tokenised corpus as compact files, in the order of its document ids, and read it back.

Token ids are replaced by their frequency rank over the whole corpus, so nearly
all fit one byte.  A rank takes one to four bytes; two bits say how many, and
four such pairs share a control byte.  Control bytes and data bytes are stored
apart, so a reader looks up the lengths of all ranks in a table and gathers
their bytes with array operations.

A file set is a folder with two Parquet tables: ``ranks``, the token id of each
rank, and ``blocks``, about a million ids per row.  Parquet brings the commit
protocol of any shared store; the columns are the format.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weft.llm.text_arrays import slices
from weft.llm.tokenizing import encoder, id_width, read_tokenizer
from weft.session import materialize, release, scratch_path
from weft.sources.tables import table_path

BLOCK_IDS = 1 << 20
_BLOCK = "part int, start long, doc_ids array<long>, n_tokens array<long>, control binary, data binary"

# The four byte lengths that each control byte stands for.
_LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def pack_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """``control, data`` of unsigned 32-bit numbers."""
    ranks = ranks.astype("<u4")
    extra = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    pairs = np.zeros(-len(ranks) % 4 + len(ranks), np.uint8)
    pairs[:len(ranks)] = extra
    control = (pairs.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    used = np.arange(4) <= extra[:, None]
    return control.tobytes(), ranks.view(np.uint8).reshape(-1, 4)[used].tobytes()


def unpack_ranks(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The numbers that :func:`pack_ranks` stored."""
    lengths = _LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:count]
    out = np.zeros((count, 4), np.uint8)
    out[np.arange(4) < lengths[:, None]] = np.frombuffer(data, np.uint8)
    return out.view("<u4").reshape(-1)


def write_token_files(docs: DataFrame, path: str, end_id: int = 2, tokenizer: str | None = None,
                      id_col: str = "doc_id", text: str = "text") -> None:
    """Write the ids of every whole text, each followed by ``end_id``, under ``path``, which must not exist yet.

    Documents follow one another by ascending id, a null id first; rows with
    the same id are all kept, in no set order.  A null text counts as empty.
    """
    definition = read_tokenizer(tokenizer)
    width = id_width(definition).str

    def tokenised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition)
        end = np.array([end_id], encode.dtype).tobytes()
        for batch in slices(batches, "body"):
            ids = [i + end for i in encode(batch.column("body"))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(ids, pa.binary())], ["id", "ids"])

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 16, np.int64)
        for batch in batches:
            seen = np.bincount(np.frombuffer(b"".join(batch.column("ids").to_pylist()), width), minlength=len(total))
            seen[:len(total)] += total
            total = seen
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["token", "n"])

    plain = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text).alias("body"))
    tokens = materialize(plain.mapInArrow(tokenised, "id long, ids binary"), "tokens", compression="zstd")
    counts = tokens.select("ids").mapInArrow(tally, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    by_rank = [r["token"] for r in counts.orderBy(F.desc("n"), "token").collect()]  # the vocabulary at most
    docs.sparkSession.createDataFrame(list(enumerate(by_rank)), "rank long, token long").coalesce(1).write.parquet(f"{path}/ranks")
    rank_of = np.zeros(max(by_rank, default=0) + 1, np.uint32)
    rank_of[by_rank] = np.arange(len(by_rank))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start, held, size = TaskContext.get().partitionId(), 0, [], 0

        def block() -> pa.RecordBatch:
            names, ids = zip(*held)
            ids = [np.frombuffer(i, width) for i in ids]
            control, data = pack_ranks(rank_of[np.concatenate(ids)])
            row = dict(part=part, start=start, doc_ids=list(names), n_tokens=list(map(len, ids)), control=control, data=data)
            schema = pa.schema([("part", pa.int32()), ("start", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                                ("n_tokens", pa.list_(pa.int64())), ("control", pa.binary()), ("data", pa.binary())])
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            for name, ids in zip(batch.column("id").to_pylist(), batch.column("ids").to_pylist()):
                held.append((name, ids))
                size += len(ids) // np.dtype(width).itemsize
                if size >= BLOCK_IDS:
                    yield block()
                    start, held, size = start + size, [], 0
        if held:
            yield block()

    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (tokens.repartitionByRange(partitions, "id").sortWithinPartitions("id").mapInArrow(blocks, _BLOCK)
     .write.option("compression", "zstd").parquet(f"{path}/blocks"))
    release(tokens)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document in a file set.

    ``start`` counts the ids of all documents before it; ``ids`` are
    little-endian unsigned 32-bit numbers, the end id included.
    """
    ranks = spark.read.parquet(f"{path}/ranks").orderBy("rank").collect()  # the vocabulary at most
    token = np.array([r["token"] for r in ranks], "<u4")

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                counts = np.array(row["n_tokens"])
                ids = token[unpack_ranks(row["control"], row["data"], int(counts.sum()))]
                ends = np.cumsum(counts)
                texts = [ids[e - n:e].tobytes() for e, n in zip(ends, counts)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(row["before"] + row["start"] + ends - counts),
                     pa.array(counts), pa.array(texts, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    blocks = spark.read.parquet(f"{path}/blocks")
    size = F.aggregate("n_tokens", F.lit(0).cast("long"), lambda total, n: total + n)
    totals = blocks.groupBy("part").agg(F.sum(size).alias("n"))
    before = totals.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    return blocks.join(F.broadcast(before), "part").mapInArrow(  # one row per partition of the writer
        documents, "doc_id long, start long, n_tokens long, ids binary")


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, read them back, and return each document's place and checksum there."""
    path = scratch_path(spark, "token-files")
    write_token_files(spark.read.parquet(table_path(data_dir, "documents")), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
