"""Compress vectors to a few bytes: one codebook entry for each part of a vector.

A vector is cut into equal parts, and each part is replaced by the number of
the nearest entry in that part's codebook.  Codebooks are refined over a few
rounds, each one pass over the vectors: tasks assign their parts and send only
sums and counts per entry.

The nearest entry is found by equal-average search.  Entries are sorted by the
sum of their components, and the search moves outward from the part's own sum.
A gap between two sums, squared and divided by the dimension, is never more
than the squared distance, so the search ends where that bound strictly
exceeds the best distance.  Everything is whole-number arithmetic, so results
don't depend on how the rows are spread.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from weft.llm.key_match import free_name
from weft.session import materialize
from weft.sources.tables import table_path

# Parts searched together, and codebook entries compared at a time.
TILE, STEP = 1024, 64


def nearest_entries(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``entry, distance``: each part's nearest row of ``book`` by squared distance; of equal ones the first."""
    k, d = book.shape
    entry, distance = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
    largest = max(int(np.abs(parts).max(initial=0)), int(np.abs(book).max(initial=0)))
    if 4 * largest * largest * d * k >= 1 << 53:
        raise ValueError("vector components are too large to compare exactly")
    by_sum = np.argsort(book.sum(1), kind="stable")
    sums, entries = book.sum(1)[by_sum].astype(float), book[by_sum].astype(float)
    # One product gives distance * k + entry, less the part's own square: its minimum is the nearest, then the first.
    weights = np.vstack([-2 * k * entries.T, k * (entries ** 2).sum(1) + by_sum])
    own = parts.sum(1)
    order = np.argsort(own, kind="stable")
    for lo in range(0, len(parts), TILE):
        rows = order[lo:lo + TILE]
        x = np.hstack([parts[rows], np.ones((len(rows), 1))])
        square, mean = k * (x[:, :-1] ** 2).sum(1), own[rows].astype(float)
        best = np.full(len(rows), np.inf)
        below = above = int(np.searchsorted(sums, mean[len(mean) // 2]))
        while below > 0 or above < k:
            reach = np.floor(best / k) * d
            up = np.flatnonzero((sums[above] <= mean) | ((sums[above] - mean) ** 2 <= reach)) if above < k else ()
            down = np.flatnonzero((sums[below - 1] >= mean) | ((mean - sums[below - 1]) ** 2 <= reach)) if below else ()
            if not len(up) and not len(down):
                break
            for near, a, b in ((up, above, min(k, above + STEP)), (down, max(0, below - STEP), below)):
                if len(near):
                    best[near] = np.minimum(best[near], (x[near] @ weights[:, a:b]).min(1) + square[near])
            above = min(k, above + STEP) if len(up) else k
            below = max(0, below - STEP) if len(down) else 0
        distance[rows], entry[rows] = np.divmod(best.astype(np.int64), k)
    return entry, distance


def _usable(vector: str) -> Column:
    return F.col(vector).isNotNull() & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))


def _whole_numbers(vectors: pa.Array, length: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """``rows, numbers``: the usable vectors' row numbers, and ``floor(scale * x)`` of their components."""
    sizes = vectors.value_lengths().fill_null(-1).to_numpy()
    fits = np.flatnonzero(sizes == length)
    values = vectors.take(pa.array(fits)).flatten().cast(pa.float64()).fill_null(np.nan)
    values = values.to_numpy(zero_copy_only=False).reshape(len(fits), length)
    finite = np.isfinite(values).all(1)
    return fits[finite], np.floor(values[finite] * scale).astype(np.int64)


def fit_codebooks(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", parts: int = 4,
                  entries: int = 256, rounds: int = 4, scale: int = 1024) -> np.ndarray | None:
    """Codebooks as an array ``[part, entry, component]`` of whole numbers; None without a usable vector.

    They start as the vectors with the ``entries`` smallest ids.  Each round
    assigns every part of every vector to its nearest entry and moves the entry
    to the rounded-down mean of its parts; an entry without parts stays.
    """
    first = vectors.where(_usable(vector) & (F.size(vector) > 0)).select(vec_id, vector)
    first = [r[1] for r in first.orderBy(F.asc_nulls_last(vec_id), vector).limit(entries).collect()]
    if not first:
        return None
    length = len(first[0])
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    start = np.floor(np.array([v for v in first if len(v) == length], float) * scale).astype(np.int64)
    books = start.reshape(len(start), parts, -1).transpose(1, 0, 2).copy()
    k, d = books.shape[1:]
    for _ in range(rounds):
        current = books.copy()

        def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals, counts = np.zeros((parts, k, d), np.int64), np.zeros((parts, k), np.int64)
            for batch in batches:
                _, numbers = _whole_numbers(batch.column(0), length, scale)
                for p, x in enumerate(numbers.reshape(-1, parts, d).transpose(1, 0, 2)):
                    entry, _ = nearest_entries(x, current[p])
                    counts[p] += np.bincount(entry, minlength=k)
                    cells = (entry[:, None] * d + np.arange(d)).ravel()
                    totals[p] += np.bincount(cells, x.ravel(), k * d).astype(np.int64).reshape(k, d)
            part, entry = np.nonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(part), pa.array(entry), pa.array(counts[part, entry]), pa.array(list(totals[part, entry]), pa.list_(pa.int64()))],
                ["part", "entry", "n", "total"])

        sums = vectors.select(vector).mapInArrow(tally, "part long, entry long, n long, total array<long>")
        sums = sums.groupBy("part", "entry").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("total")[i]) for i in range(d)]))
        for part, entry, n, total in sums.collect():  # one row per codebook entry
            books[part, entry] = np.array(total) // n
    return books


def encode_vectors(vectors: DataFrame, books: np.ndarray, vector: str = "embedding", scale: int = 1024,
                   code: str = "code", error: str = "error") -> DataFrame:
    """Add each vector's ``code``, one byte per part as two hex digits, and its squared ``error``, summed over parts.

    Rows are dropped whose vector is null, holds a null or non-finite
    component, or has another length than the codebooks'.  All other columns
    are kept (older ones named like the new ones are replaced); rows with the
    same id or vector stay separate.
    """
    parts, k, d = books.shape
    if k > 256:
        raise ValueError("a code has one byte per part, so a codebook can't exceed 256 entries")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, numbers = _whole_numbers(batch.column(batch.schema.get_field_index(vector)), parts * d, scale)
            codes, errors = np.zeros((len(rows), parts), np.uint8), np.zeros(len(rows), np.int64)
            for p in range(parts):
                entry, distance = nearest_entries(numbers[:, p * d:(p + 1) * d], books[p])
                codes[:, p], errors = entry, errors + distance
            kept = batch.take(pa.array(rows))
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array([c.tobytes().hex() for c in codes], pa.string()), pa.array(errors)],
                                             [*kept.schema.names, code, error])

    vectors = vectors.drop(code, error)
    schema = StructType([*vectors.schema, StructField(code, StringType()), StructField(error, LongType())])
    return vectors.mapInArrow(encode, schema)


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all components by part, entry and position, as comma-joined decimal numbers."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def with_label_error(coded: DataFrame, label: str = "label", error: str = "error", name: str = "label_error") -> DataFrame:
    """Add the ``error`` summed over all rows with the same ``label``; rows without a label count together."""
    key = free_name(coded, "_label")
    sums = coded.groupBy(F.col(label).alias(key)).agg(F.sum(error).alias(name))
    return coded.join(sums, F.col(label).eqNullSafe(F.col(key))).drop(key)


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and error of every usable embedding, with its label's total error and the digest of the codebooks."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings")).select("vec_id", "embedding", "label")
    books = fit_codebooks(vectors)
    if books is None:
        return spark.createDataFrame([], "vec_id long, code string, error long, label_error long, codebooks_sha256 string")
    coded = materialize(encode_vectors(vectors, books).drop("embedding"), "codes")
    return with_label_error(coded).select("vec_id", "code", "error", "label_error",
                                          F.lit(codebook_digest(books)).alias("codebooks_sha256"))
