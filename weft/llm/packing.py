"""Pack documents of any length into training sequences of one fixed length.

Documents are tokenised and cut into pieces no longer than a sequence.  The
pieces are dealt at random into groups of a few thousand, and each group is
packed by itself, first-fit decreasing: the longest piece first, each into the
first sequence with room.  A tournament tree over the room left in the
sequences finds that one in logarithmic time.  Groups of this size waste little
padding, and their number, not their size, grows with the corpus.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.llm.text_arrays import slices
from weft.llm.tokenizing import encoder, read_tokenizer
from weft.sources.tables import table_path

# A group gets about as many documents, or whole sequences of text at this many bytes a token, whichever makes more groups.
GROUP_PIECES, TOKEN_BYTES = 2048, 4


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """``bin, offset`` of each length, all of which are at most ``capacity``."""
    n = len(lengths)
    leaves = 1 << max(0, n - 1).bit_length()
    room = [capacity] * (2 * leaves)  # room[1] is the root; a parent has the larger room of its two children
    bins, offsets = np.zeros(n, np.int64), np.zeros(n, np.int64)
    for i in np.argsort(-lengths, kind="stable").tolist():
        size, at = int(lengths[i]), 1
        while at < leaves:
            at *= 2
            if room[at] < size:
                at += 1
        bins[i], offsets[i] = at - leaves, capacity - room[at]
        room[at] -= size
        while at > 1:
            at //= 2
            room[at] = max(room[2 * at], room[2 * at + 1])
    return bins, offsets


def _pieces(docs: DataFrame, definition: str, end_id: int, length: int) -> DataFrame:
    """``id, start, length, doc_tokens, ids_crc32, ids``: each document's ids with ``end_id`` after them, cut into pieces."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition)
        width, end = encode.dtype.itemsize, np.array([end_id], encode.dtype).tobytes()
        for batch in slices(batches, "body"):
            rows = []
            for doc, ids in zip(batch.column("id").to_pylist(), encode(batch.column("body"))):
                ids += end
                total = len(ids) // width
                wide = np.frombuffer(ids, encode.dtype).astype("<u4")
                rows += [(doc, s, min(length, total - s), total, zlib.crc32(wide[s:s + length]), ids[s * width:(s + length) * width])
                         for s in range(0, total, length)]
            types = [pa.int64()] * 5 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                             ["id", "start", "length", "doc_tokens", "ids_crc32", "ids"])

    return docs.mapInArrow(cut, "id long, start long, length long, doc_tokens long, ids_crc32 long, ids binary")


def pack_documents(docs: DataFrame, length: int = 2048, end_id: int = 1, tokenizer: str | None = None,
                   id_col: str = "doc_id", text: str = "text", seed: int = 0) -> DataFrame:
    """One row per piece: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset, ids``.

    ``start``: the document's ids before the piece.  ``sequence_id, offset``:
    where the piece lies; a sequence's pieces follow one another without a gap
    from offset 0, and what is left up to ``length`` is padding.  ``ids``:
    little-endian numbers, 16 bits wide if the vocabulary allows it, else 32.
    ``ids_crc32``: the checksum of the ids as 32-bit numbers, made with them, so
    that a reader can tell whether a piece arrived whole.
    A null or empty text is one piece that holds ``end_id``.  Ids may be null
    or repeated: every row is packed.
    """
    definition = read_tokenizer(tokenizer)
    rows, size = docs.agg(F.count("*"), F.coalesce(F.sum(F.octet_length(text)), F.lit(0))).first()
    groups = max(1, math.ceil(max(rows, size / TOKEN_BYTES / length) / GROUP_PIECES))
    plain = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text).alias("body"))
    # The hash covers the content, so that rows without an id or with the same one are spread as well.
    draw = F.pmod(F.xxhash64(F.lit(seed), "id", "start", "ids_crc32"), F.lit(groups))

    def place(table: pa.Table) -> pa.Table:
        bins, offsets = first_fit_decreasing(table.column("length").to_numpy(), length)
        sequence = (table.column("draw")[0].as_py() << 32) + bins
        placed = table.select(["start", "length", "ids_crc32", "doc_tokens"]).add_column(0, "doc_id", table.column("id"))
        return placed.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offsets)).append_column(
            "ids", table.column("ids"))

    return (_pieces(plain, definition, end_id, length).withColumn("draw", draw).groupBy("draw").applyInArrow(
        place, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per piece of a document: its place in the packed sequences and a checksum of its ids."""
    return pack_documents(spark.read.parquet(table_path(data_dir, "documents"))).drop("ids")
