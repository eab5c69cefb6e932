"""Find which 64-bit keys of a document also belong to other documents, at a few bytes per key.

Deduplication asks this about nearly every position of a corpus, so a row per
key would dwarf the text.  Instead a task packs its keys into one row per
bucket of the key space, and a bucket's rows meet in one task.

A key that many documents share does not pile up there: each task settles what
it can see itself (the key is in two of its own documents) and sends the key
once, whatever the number of documents that hold it.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.llm.text_arrays import mix, slices

_U = np.uint64
_LOW = _U(0xFFFFFFFF)
_PACKED = "bucket int, settled boolean, ids binary, counts binary, keys binary, anchors binary"

# ``keys_of(batch) -> keys, rows, anchors``: the keys, the batch row each belongs to, and which are anchors (or None).
KeysOf = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray, np.ndarray | None]]


def bucket_count(docs: DataFrame, text: str) -> int:
    """Buckets that keep each one's keys well within a task's memory: one per 32 MB of text, and 64 at least."""
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return max(64, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(total / (32 << 20)))


def codes(keys: np.ndarray, buckets: int, exact: bool) -> np.ndarray:
    """What a match reports for a key: the key itself, or its bucket and low 32 bits."""
    return keys if exact else ((keys >> _U(32)) % _U(buckets) << _U(32)) | (keys & _LOW)


def _rows(bucket, settled, doc, code, anchor, exact) -> Iterator[tuple]:
    order = np.lexsort((doc, bucket))
    bucket, doc, code, anchor = bucket[order], doc[order], code[order], anchor[order]
    cuts = np.flatnonzero(np.diff(bucket)) + 1
    for lo, hi in zip(np.r_[0, cuts], np.r_[cuts, len(bucket)]):
        d = doc[lo:hi]
        starts = np.flatnonzero(np.r_[True, d[1:] != d[:-1]])
        keys = code[lo:hi] if exact or settled else (code[lo:hi] & _LOW).astype(np.uint32)
        yield (int(bucket[lo]), settled, d[starts].tobytes(), np.diff(np.r_[starts, hi - lo]).astype(np.uint32).tobytes(),
               keys.tobytes(), np.packbits(anchor[lo:hi]).tobytes())


def _grouped(key: np.ndarray, doc: np.ndarray, anchor: np.ndarray):
    """Sort by key, then document; return the sorted arrays, first of key, first of pair, and what is shared."""
    order = np.lexsort((doc, key))
    key, doc, anchor = key[order], doc[order], anchor[order]
    first = np.r_[True, key[1:] != key[:-1]]
    pair = first | np.r_[True, doc[1:] != doc[:-1]]
    starts = np.flatnonzero(first)
    which = np.cumsum(first) - 1
    return key, doc, first, pair, (np.add.reduceat(pair.astype(np.int64), starts) > 1)[which], \
        np.logical_or.reduceat(anchor, starts)[which]


def _pack(key, doc, anchor, buckets: int, exact: bool, first_too: bool) -> Iterator[tuple]:
    key, doc, first, pair, shared, anchored = _grouped(codes(key, buckets, exact), doc, anchor)
    home = ((mix(key) if exact else key >> _U(32)) % _U(buckets)).astype(np.int32)
    yield from _rows(home[first], False, doc[first], key[first], anchored[first], exact)
    known = pair & shared & (first_too | ~first)
    if known.any():  # these may go to any bucket: spread them by document
        away = (mix(doc[known].astype(np.uint64)) % _U(buckets)).astype(np.int32)
        yield from _rows(away, True, doc[known], key[known], anchored[known], exact)


def _match(table: pa.Table, exact: bool, first_too: bool) -> pa.Table:
    rows = table.select(["settled", "ids", "counts", "keys", "anchors"]).to_pylist()
    bucket = table.column("bucket")[0].as_py()
    found, fresh = [], []
    for r in rows:
        doc = np.repeat(np.frombuffer(r["ids"], np.int64), np.frombuffer(r["counts"], np.uint32))
        if r["settled"]:
            found.append((doc, np.frombuffer(r["keys"], np.uint64)))
        else:
            fresh.append((np.frombuffer(r["keys"], np.uint64 if exact else np.uint32), doc,
                          np.unpackbits(np.frombuffer(r["anchors"], np.uint8), count=len(doc)).astype(bool)))
    if fresh:
        key, doc, first, pair, shared, anchored = _grouped(*(np.concatenate(x) for x in zip(*fresh)))
        hit = pair & shared & anchored & (first_too | ~first)
        code = key[hit] if exact else key[hit].astype(np.uint64) | (_U(bucket) << _U(32))
        found.append((doc[hit], code))
    return by_document(*(np.concatenate(x) for x in zip(*found)))


def by_document(doc: np.ndarray, values: np.ndarray) -> pa.Table:
    """``match_id, matches``: one row per document with its values, one or more 64-bit numbers each, in binary."""
    order = np.argsort(doc, kind="stable")
    doc, values = doc[order], values[order]
    starts = np.flatnonzero(np.r_[True, doc[1:] != doc[:-1]]) if len(doc) else np.zeros(0, np.int64)
    width = 8 * (values.shape[1] if values.ndim > 1 else 1)
    offsets = pa.py_buffer((np.r_[starts, len(doc)] * width).astype(np.int32).tobytes())
    blobs = pa.Array.from_buffers(pa.binary(), len(starts), [None, offsets, pa.py_buffer(values.tobytes())])
    return pa.table({"match_id": pa.array(doc[starts]), "matches": blobs})


def matched_keys(docs: DataFrame, id_col: str, text: str, keys_of: KeysOf, buckets: int, exact: bool = False,
                 first_too: bool = True) -> DataFrame:
    """``match_id, matches``: for each document id, the codes of its keys that another document also has.

    ``keys_of`` computes the keys from a record batch of ``docs``.  Where it
    marks anchors, a key matches only if it is an anchor in one of the
    documents at least (two documents of one task match in any case).
    ``first_too=False`` leaves out the match of the document with the lowest id.
    With ``exact`` whole keys are compared and returned; otherwise the bucket
    and 32 bits are, enough to preselect.  ``matches`` holds little-endian
    unsigned 64-bit numbers; a number may be repeated.

    Rows with a null id match nothing; rows with the same id are one document.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.split()[0] for f in _PACKED.split(", ")]
        types = [pa.int32(), pa.bool_(), pa.binary(), pa.binary(), pa.binary(), pa.binary()]
        held, size = [], 0

        def flush():
            key, doc, anchor = (np.concatenate(x) for x in zip(*held))
            if len(key):
                out = list(zip(*_pack(key, doc, anchor, buckets, exact, first_too)))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(out, types)], names)

        for batch in slices(batches, text):
            key, row, anchor = keys_of(batch)
            ids = batch.column(id_col)
            known = ids.is_valid().to_numpy(zero_copy_only=False)[row]
            anchor = np.ones(len(key), bool) if anchor is None else anchor
            held.append((key[known], ids.fill_null(0).to_numpy()[row[known]].astype(np.int64), anchor[known]))
            size += len(key)
            if size > 1_000_000:
                yield from flush()
                held, size = [], 0
        if size:
            yield from flush()

    rows = docs.mapInArrow(packed, _PACKED)
    hits = rows.groupBy("bucket").applyInArrow(lambda t: _match(t, exact, first_too), "match_id long, matches binary")
    return hits.groupBy("match_id").agg(F.listagg("matches").alias("matches"))


def in_matches(code: np.ndarray, row: np.ndarray, matches: pa.Array) -> np.ndarray:
    """Which of the codes are among the ``matches`` of their own row."""
    rows = matches.to_pylist()
    known = [np.frombuffer(m, np.uint64) for m in rows if m]
    if not known:
        return np.zeros(len(code), bool)
    owner = np.repeat([i for i, m in enumerate(rows) if m], [len(k) for k in known])
    tie = lambda c, r: mix(c ^ mix(r.astype(np.uint64) + _U(1)))
    return np.isin(tie(code, row), tie(np.concatenate(known), owner))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
