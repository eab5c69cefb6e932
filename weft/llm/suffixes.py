"""Remove byte strings that already occur earlier in the corpus, by sorting the suffixes that may repeat.

Sorting every suffix of a corpus would move each byte a hundred times, so two
steps come first.  Every window of ``window`` bytes has an anchor, the position
in it whose following bytes hash lowest.  Equal windows have equal anchors, so
only windows whose anchor occurs twice can repeat; and all windows that have one
anchor lie together in one short excerpt of the text.  Excerpts with equal
anchors meet in one task.

An anchor that very many places share, say a phrase of a licence in ever new
surroundings, would outgrow that task.  A sample of the texts tells which
anchors these are.  Their excerpts are cut into single windows, which meet by
the hash of the whole window: equal ones still in one task, others anywhere.

Excerpts overlap, and in a corpus full of copies they outweigh the texts.  So
they are written first, in the order of the texts, where compression takes the
overlap out again.  Then they are exchanged in a few passes, one at a time.

Where excerpts meet, the suffixes that start the windows are sorted deep-shallow: by their
first bytes as machine words, and where those are equal, by a blind trie, which
looks at a few bits of a suffix to find its neighbour and at the rest once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.llm.key_match import bucket_count, by_document, codes, free_name, in_matches, matched_keys
from weft.llm.text_arrays import mix, slices, text_bytes, window_hashes
from weft.session import carry_folder, free_shuffles, materialize, release
from weft.sources.tables import table_path

_U = np.uint64
SHALLOW = 16
# An anchor with more windows than this in the corpus is frequent, judged by one text in so many.
MOST_WINDOWS, SAMPLED = 1 << 16, 16
PASSES = 2


class BlindTrie:
    """Binary trie over equally long bit strings that stores branching bits only."""

    def __init__(self) -> None:
        self.root: list | int | None = None
        self.strings: list[int] = []
        self.members: list[list[int]] = []

    def add(self, bits: int, member: int) -> None:
        """Add a string; equal strings share a leaf."""
        node = self.root
        while isinstance(node, list):
            node = node[2] if bits >> node[0] & 1 else node[1]
        if node is not None:
            differs = bits ^ self.strings[node]
            if not differs:
                self.members[node].append(member)
                return
        leaf = len(self.strings)
        self.strings.append(bits)
        self.members.append([member])
        if node is None:
            self.root = leaf
            return
        branch, above, at = differs.bit_length() - 1, None, self.root
        while isinstance(at, list) and at[0] > branch:
            above, at = at, at[2] if bits >> at[0] & 1 else at[1]
        new = [branch, at, leaf] if bits >> branch & 1 else [branch, leaf, at]
        if above is None:
            self.root = new
        else:
            above[2 if bits >> above[0] & 1 else 1] = new

    def in_order(self) -> Iterator[list[int]]:
        """The members of each leaf, in the order of their strings."""
        pending = [] if self.root is None else [self.root]
        while pending:
            node = pending.pop()
            if isinstance(node, list):
                pending += [node[2], node[1]]
            else:
                yield self.members[node]


def sorted_classes(text: bytes, starts: np.ndarray, length: int) -> Iterator[list[int]]:
    """Indices of ``starts`` grouped by equal ``text[start:start + length]``, in the order of those strings."""
    data = np.frombuffer(text + bytes(SHALLOW), np.uint8)
    depth = min(SHALLOW, length)
    head = np.zeros((len(starts), SHALLOW), np.uint8)
    head[:, :depth] = data[starts[:, None] + np.arange(depth)]
    words = head.view(">u8").astype(np.uint64)
    order = np.lexsort(words.T[::-1])
    words = words[order]
    cuts = np.flatnonzero((words[1:] != words[:-1]).any(1)) + 1 if len(words) else []
    order, at = order.tolist(), starts.tolist()
    for lo, hi in zip([0, *cuts], [*cuts, len(order)]):
        if hi - lo < 2:
            yield from ([i] for i in order[lo:hi])
            continue
        trie = BlindTrie()
        for i in order[lo:hi]:
            trie.add(int.from_bytes(text[at[i] + depth:at[i] + length], "big"), i)
        yield from trie.in_order()


def _excerpts(texts: pa.Array, window: int) -> tuple[np.ndarray, ...]:
    """``key, row, first, last``: each anchor, its text, and the first and last window that has it."""
    data, offsets = text_bytes(texts)
    size = min(32, window)
    span = window - size + 1
    hashes = window_hashes(data, size)
    if len(data) < window:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.int64, np.int64, np.int64))
    # The lowest hash of each span, the leftmost of equals: high half hash, low half position.
    least, reach = (hashes & ~_U(0xFFFFFFFF)) | np.arange(len(hashes), dtype=np.uint64), 1
    while 2 * reach <= span:
        least, reach = np.minimum(least[:-reach], least[reach:]), 2 * reach
    if reach < span:
        least = np.minimum(least[:len(least) - (span - reach)], least[span - reach:])
    start = np.arange(len(least))
    row = np.searchsorted(offsets, start, "right") - 1
    inside = start + window <= offsets[row + 1]
    start, row, anchor = start[inside], row[inside], (least[inside] & _U(0xFFFFFFFF)).astype(np.int64)
    if not len(start):
        return np.zeros(0, np.uint64), row, start, start
    new = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])])
    return mix(hashes[anchor[new]]), row[new], start[new], start[np.r_[new[1:], len(start)] - 1]


def frequent_anchors(docs: DataFrame, text: str, window: int) -> np.ndarray:
    """The anchors whose windows are too many for one task, in ascending order; at most one per ``MOST_WINDOWS`` bytes."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            key, _, first, last = _excerpts(batch.column(text), window)
            key, which = np.unique(key, return_inverse=True)
            windows = np.bincount(which, last - first + 1, len(key)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(windows)], ["key", "windows"])

    often = (docs.select(text).sample(1 / SAMPLED, seed=0).mapInArrow(counted, "key long, windows long")
             .groupBy("key").agg(F.sum("windows").alias("windows")).where(F.col("windows") > MOST_WINDOWS / SAMPLED))
    return np.sort(np.array([r.key for r in often.select("key").collect()], np.int64).view(np.uint64))


def _single_windows(data: bytes, hashes: np.ndarray, excerpts: list[tuple[int, int, int, int]], window: int,
                    buckets: int) -> Iterator[tuple]:
    """Rows for the windows of excerpts ``id, start, windows, at``, which come in the order of their places.

    Of equal windows only the earliest goes on with its bytes.
    """
    seen: dict[bytes, tuple[int, int]] = {}
    for doc, start, windows, at in excerpts:
        settled = 0  # windows in a row, up to here, that an earlier place has
        for i, key in enumerate(hashes[at:at + windows].tolist()):
            body = data[at + i:at + i + window]
            if seen.setdefault(body, (doc, start + i)) < (doc, start + i):
                settled += 1
                continue
            if settled:
                yield doc % buckets, 0, doc, start + i - settled, settled, None
                settled = 0
            yield key % buckets, key - (key >> 63 << 64), doc, start + i, 1, body
        if settled:
            yield doc % buckets, 0, doc, start + windows - settled, settled, None


def excerpt_rows(docs: DataFrame, window: int, buckets: int, often: np.ndarray, id_col: str, text: str,
                 matches: str) -> DataFrame:
    """``bucket, key, id, start, windows, body``: the excerpts that may repeat, and the bucket where equal ones meet.

    ``body`` is null where an earlier place with the same bytes is known already.
    Excerpts of the anchors ``often`` are cut into single windows.
    """

    def excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            key, row, first, last = _excerpts(batch.column(text), window)
            known = batch.column(id_col).is_valid().to_numpy(zero_copy_only=False)[row]
            twin = pd.DataFrame({"k": key, "r": row}).duplicated(keep=False).to_numpy()
            use = known & (twin | in_matches(codes(key, buckets, False), row, batch.column(matches)))
            key, row, first, last = key[use], row[use], first[use], last[use]
            array, offsets = text_bytes(batch.column(text))
            data, ids = array.tobytes(), batch.column(id_col).fill_null(0).to_numpy()[row]
            frequent = np.isin(key, often)
            seen: dict[bytes, tuple[int, int]] = {}
            out, split = [], []
            starts = first - offsets[row]
            for i in np.lexsort((starts, ids)).tolist():  # so that the first of equal excerpts is the earliest
                place, body = (int(ids[i]), int(starts[i])), data[first[i]:last[i] + window]
                settled = seen.setdefault(body, place) < place
                if frequent[i] and not settled:
                    split.append((*place, int(last[i] - first[i] + 1), int(first[i])))
                    continue
                home = place[0] if settled else int(key[i])
                out.append((home % buckets, int(key[i].view(np.int64)), *place, int(last[i] - first[i] + 1),
                            None if settled else body))
            if split:
                out += _single_windows(data, window_hashes(array, window), split, window, buckets)
            if out:
                types = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)],
                                                 ["bucket", "key", "id", "start", "windows", "body"])

    return docs.mapInArrow(excerpts, "bucket int, key long, id long, start long, windows long, body binary")


def _repeated(table: pa.Table, window: int) -> pa.Table:
    """The byte ranges of a bucket's excerpts that repeat an earlier place."""
    found: list[tuple[int, int, int]] = []
    groups: dict[int, dict[bytes, list[tuple[int, int]]]] = {}
    columns = (table.column(c).to_pylist() for c in ("key", "id", "start", "windows", "body"))
    for key, doc, start, windows, body in zip(*columns):
        if body is None:
            found.append((doc, start, start + windows + window - 1))
        else:
            groups.setdefault(key, {}).setdefault(body, []).append((doc, start))
    for bodies in groups.values():
        for body, places in bodies.items():
            first = min(places)
            found += [(doc, start, start + len(body)) for doc, start in places if (doc, start) > first]
        if len(bodies) < 2:
            continue
        text = b"".join(bodies)
        counts = np.array([len(b) - window + 1 for b in bodies])
        inside = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        owner = np.repeat(np.arange(len(counts)), counts)
        begins = np.repeat(np.cumsum(counts + window - 1) - (counts + window - 1), counts) + inside
        firsts = [min(p) for p in bodies.values()]
        for same in sorted_classes(text, begins, window):
            if len(same) > 1:
                places = [(firsts[owner[i]][0], firsts[owner[i]][1] + int(inside[i])) for i in same]
                first = min(places)
                found += [(doc, start, start + window) for doc, start in places if (doc, start) > first]
    doc, start, end = np.array(found, np.int64).reshape(-1, 3).T
    return by_document(doc, np.stack([start, end], 1).astype(np.uint64))


def remove_repeated_bytes(docs: DataFrame, window: int = 100, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``kept``, the bytes that stay, and ``n_removed`` and ``n_spans``, what was cut from ``text``.

    Texts are UTF-8 bytes.  A byte goes if a string of ``window`` bytes that
    covers it also starts earlier: in a document with a lower id, or before it
    in the same one.  Strings are judged on the texts as they came and never
    span two documents.  ``kept`` is binary, since a cut may fall inside a
    character; a null text counts as empty.  Rows without an id stay whole, and
    rows with the same id count as one place each.  Columns with these names
    are replaced.
    """
    buckets = bucket_count(docs, text)
    matches_col, match_id, done = (free_name(docs, n) for n in ("matches", "match_id", "cut"))

    def anchors(batch: pa.RecordBatch):
        key, row, _, _ = _excerpts(batch.column(text), window)
        return key, row, None

    def joined(frame: DataFrame, found: DataFrame) -> DataFrame:
        found = found.select(F.col("match_id").alias(match_id), F.col("matches").alias(matches_col))
        return frame.join(found, frame[id_col] == found[match_id], "left")

    plain = docs.select(id_col, text)
    often = frequent_anchors(plain, text, window)
    shared = materialize(matched_keys(plain, id_col, text, anchors, buckets), "matches", compression="zstd")
    free_shuffles(docs.sparkSession)  # all keys, before all texts are exchanged
    excerpts = materialize(excerpt_rows(joined(plain, shared).select(id_col, text, matches_col), window, buckets, often, id_col,
                                        text, matches_col), "excerpts", compression="zstd")
    release(shared)
    parts = []
    for turn in range(PASSES):
        free_shuffles(docs.sparkSession)  # the texts, or the excerpts of the pass before
        parts.append(materialize(excerpts.where(F.col("bucket") % PASSES == turn).groupBy("bucket").applyInArrow(
            lambda t: _repeated(t, window), "match_id long, matches binary"), "repeats", compression="zstd"))
    release(excerpts)
    ranges = materialize(reduce(DataFrame.unionByName, parts).groupBy("match_id").agg(F.listagg("matches").alias("matches")),
                         "ranges", compression="zstd")
    release(*parts)

    @F.pandas_udf("kept binary, n_removed long, n_spans long")
    def cut(texts: pd.Series, matches: pd.Series) -> pd.DataFrame:
        out = []
        for body, found in zip(texts, matches):
            if body is None or found is None:
                out.append((None, 0, 0))
                continue
            data = np.frombuffer(body.encode(), np.uint8)
            edge = np.zeros(len(data) + 1, np.int64)
            for column, step in zip(np.frombuffer(found, np.uint64).astype(np.int64).reshape(-1, 2).T, (1, -1)):
                np.add.at(edge, np.minimum(column, len(data)), step)
            gone = np.cumsum(edge)[:-1] > 0
            out.append((data[~gone].tobytes(), int(gone.sum()), int((gone & ~np.r_[False, gone[:-1]]).sum())))
        return pd.DataFrame(out, columns=["kept", "n_removed", "n_spans"])

    others = [c for c in docs.columns if c not in ("kept", "n_removed", "n_spans")]
    out = (joined(docs, ranges)
           .withColumn(done, cut(F.when(F.col(matches_col).isNotNull(), F.col(text)), matches_col))
           .select(*others, F.coalesce(f"{done}.kept", F.encode(F.coalesce(text, F.lit("")), "UTF-8")).alias("kept"),
                   f"{done}.n_removed", f"{done}.n_spans"))
    return carry_folder(out, ranges)


def documents_without_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document: its bytes, how many repeat an earlier place, and a digest of the rest."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return remove_repeated_bytes(docs).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_removed", "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"))
