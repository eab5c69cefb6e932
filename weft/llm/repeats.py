"""Remove word passages that already stand in an earlier document.

Fixed-block anchors find them.  Every document is cut into blocks of half a
window that do not overlap; those blocks are the index.  Every rolling window
of a block's length probes it, in all documents.  A repeated window of
``window`` words holds at least one whole block of the other document, so a
passage without a hit cannot be a repeat.  Around the hits, the full windows
are then compared: the document with the lowest id keeps its copy, and in the
others the union of the repeated windows, the maximal repeat, is removed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.llm.key_match import bucket_count, codes, free_name, in_matches, matched_keys
from weft.llm.text_arrays import Words, hashed_words
from weft.sources.tables import table_path

SEPARATORS = r"[\x20\x09-\x0D]+"


def _rows_of(words: Words, at: np.ndarray) -> np.ndarray:
    return np.searchsorted(words.first, at, "right") - 1


def _block_probes(texts: pa.Array, window: int) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """Every rolling block in the documents long enough to hold a window."""
    words = hashed_words(texts)
    keys, at = words.windows((window + 1) // 2)
    row = _rows_of(words, at)
    long_enough = words.counts[row] >= window
    return words, keys[long_enough], at[long_enough], row[long_enough]


def remove_repeats(docs: DataFrame, window: int = 50, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and ``n_removed``, the number of words cut.

    A word goes if a window of ``window`` consecutive words that covers it also
    starts in a document with a lower id.  Windows are judged on the texts as
    they came.  A text that loses words is its other words joined by single
    spaces; any other text stays as it is, a null included.  Rows without an id
    stay as they are; rows with the same id count as one document.  An existing
    column ``n_removed`` is replaced.
    """
    block = (window + 1) // 2
    buckets = bucket_count(docs, text)
    matches_col, match_id, done = (free_name(docs, n) for n in ("matches", "match_id", "cut"))
    plain = docs.select(id_col, text)

    def anchors(batch: pa.RecordBatch):
        words, keys, at, row = _block_probes(batch.column(text), window)
        return keys, row, (at - words.first[row]) % block == 0

    def windows_near_hits(batch: pa.RecordBatch):
        words, keys, at, row = _block_probes(batch.column(text), window)
        hit = np.zeros(len(words.hashes) + window + 1, np.int64)
        hit[at[in_matches(codes(keys, buckets, False), row, batch.column(matches_col))] + 1] = 1
        hits = np.cumsum(hit)
        whole, start = words.windows(window)
        near = hits[start + window - block + 1] > hits[start]
        return whole[near], _rows_of(words, start[near]), None

    def joined(frame: DataFrame, found: DataFrame) -> DataFrame:
        """Both joins exchange the texts the same way, so Spark does it once."""
        found = found.select(F.col("match_id").alias(match_id), F.col("matches").alias(matches_col))
        return frame.join(found, frame[id_col] == found[match_id], "left")

    hit = joined(plain, matched_keys(plain, id_col, text, anchors, buckets)).select(
        id_col, F.when(F.col(matches_col).isNotNull(), F.col(text)).alias(text), matches_col)
    earlier = matched_keys(hit, id_col, text, windows_near_hits, buckets, exact=True, first_too=False)

    @F.pandas_udf("text string, n_removed long")
    def cut(body: pd.Series, matches: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"text": body, "n_removed": 0})
        for i in np.flatnonzero(matches.notna() & body.notna()):
            words = hashed_words(pa.array([body.iat[i]]))
            whole, start = words.windows(window)
            start = start[np.isin(whole, np.frombuffer(matches.iat[i], np.uint64))]
            edge = np.zeros(len(words.hashes) + 1, np.int64)
            np.add.at(edge, start, 1)
            np.add.at(edge, start + window, -1)
            gone = np.cumsum(edge)[:-1] > 0
            kept = [w for w, g in zip(body.iat[i].encode().split(), gone) if not g]
            out.iat[i, 0], out.iat[i, 1] = b" ".join(kept).decode(), int(gone.sum())
        return out

    out = joined(docs, earlier).withColumn(done, cut(F.when(F.col(matches_col).isNotNull(), F.col(text)), matches_col))
    others = [c for c in docs.columns if c != "n_removed"]
    return out.select(
        *[F.when(F.col(matches_col).isNotNull(), F.col(f"{done}.text")).otherwise(F.col(c)).alias(c) if c == text
          else F.col(c) for c in others],
        F.coalesce(F.col(f"{done}.n_removed"), F.lit(0)).cast("long").alias("n_removed"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document: its words, how many repeat an earlier document, and a digest of the rest."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    words = F.filter(F.split(F.coalesce("text", F.lit("")), SEPARATORS), lambda w: w != "")
    return (remove_repeats(docs).withColumn("words", words).select(
        "doc_id", (F.size("words") + F.col("n_removed")).alias("n_words"), "n_removed",
        F.sha2(F.array_join("words", " "), 256).alias("kept_sha256")))
