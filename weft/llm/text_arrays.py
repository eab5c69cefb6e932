"""Words and rolling window hashes of whole Arrow text columns, computed with numpy.

A task sees its documents as one byte array with offsets.  Words, word hashes
and the hashes of all windows of ``n`` words come from a handful of array
passes, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_U = np.uint64
_BASE = _U(0x9E3779B97F4A7C15 | 5)
_WORD_BASE = _U(0xD6E8FEB86659FD95)

# Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
NOT_BLANK = np.ones(256, bool)
NOT_BLANK[[9, 10, 11, 12, 13, 32]] = False

# ASCII letters and digits, and every byte of a character beyond ASCII.
ALPHANUMERIC = np.array([chr(b).isalnum() or b > 127 for b in range(256)])

# ASCII letters, and every byte of a character beyond ASCII.
LETTERS = np.array([chr(b).isalpha() or b > 127 for b in range(256)])

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BYTE_CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * _U(2) + _U(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


class _Powers:
    """Powers of an odd base modulo 2**64, and of its inverse, grown on demand."""

    def __init__(self, base: np.uint64):
        self.base, self.inverse = base, _U(pow(int(base), -1, 2**64))
        self.up = self.down = np.ones(1, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 1 << 16)
            for name, base in (("up", self.base), ("down", self.inverse)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        return self.up[:n], self.down[:n]


_byte_powers, _word_powers = _Powers(_BASE), _Powers(_WORD_BASE)


def _range_hashes(codes: np.ndarray, powers: _Powers, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``codes[starts:ends]`` for each pair, from one running sum."""
    up, down = powers.get(len(codes) + 1)
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[:-1], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """The words of several documents in a row.

    ``hashes``: one per word.  ``first``: index of each document's first word,
    with the number of words at the end.  ``starts, ends``: each word's bytes
    in the joined texts; ``offsets``: where each document starts there.
    """

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """``hashes, at``: every window of ``n`` words inside a document and the index of its first word."""
        counts = self.counts
        inside = np.repeat(self.first[1:], counts) - np.arange(len(self.hashes)) >= n
        at = np.flatnonzero(inside)
        return _range_hashes(mix(self.hashes), _word_powers, at, at + n), at


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """``data, offsets`` of a string column: all UTF-8 bytes and where each text starts; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.string())
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    if not len(offsets):
        offsets = np.zeros(1, np.int64)
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0]: offsets[-1]] if data and offsets[-1] > offsets[0] \
        else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def hashed_words(texts: pa.Array | pa.ChunkedArray, lower: bool = False, inside: np.ndarray = NOT_BLANK) -> Words:
    """Split texts into words, runs of ``inside`` bytes, and hash each; ``lower`` folds A-Z first."""
    data, offsets = text_bytes(texts)
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), none, none, offsets)
    inside = inside[data]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[edges] = inside[edges]
    finishes = inside.copy()
    finishes[:-1] &= ~inside[1:]
    finishes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    codes = (_BYTE_CODES[_LOWER] if lower else _BYTE_CODES)[data]
    return Words(_range_hashes(codes, _byte_powers, starts, ends), np.searchsorted(starts, offsets), starts, ends, offsets)


def term_column(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """``terms, row``: all runs of letters with A-Z in lower case, as a string column, and the text each stands in."""
    data, offsets = text_bytes(texts)
    inside = np.r_[False, LETTERS[data], False]
    row_edges = np.zeros(len(data) + 1, bool)
    row_edges[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | row_edges))
    letters = np.concatenate([[0], np.cumsum(inside[1:-1])]).astype(np.int64)
    cuts = pa.py_buffer(np.append(letters[starts], letters[-1]).astype(np.int64).tobytes())
    joined = pa.py_buffer(_LOWER[data[inside[1:-1]]].tobytes())
    terms = pa.Array.from_buffers(pa.large_string(), len(starts), [None, cuts, joined]).cast(pa.string())
    return terms, np.searchsorted(offsets, starts, "right") - 1


def window_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of ``size`` bytes from every position of ``data`` that has so many left."""
    at = np.arange(max(0, len(data) - size + 1))
    return _range_hashes(_BYTE_CODES[data], _byte_powers, at, at + size)


def slices(batches: Iterable[pa.RecordBatch], column: str, most_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``most_bytes`` of text, and one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(column))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + most_bytes, "right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end
