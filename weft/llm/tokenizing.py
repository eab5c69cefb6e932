"""Token ids of whole texts inside Spark tasks, by the ``tokenizers`` library."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_BPE = "word_bpe_49k.json"

# What a worker's memory of known words may take, and what an entry takes besides its letters.
MEMORY_BYTES, ENTRY_BYTES = 64 << 20, 170

# Punctuation that often closes a word.
_MARKS = b".,;:!?#$%&*"


def tokenizer_file(path: str | None, name: str = WORD_BPE) -> str:
    """``path``, or the file ``name`` in the folder that the environment variable TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str | None) -> str:
    """The tokenizer's definition, read where the job starts, so that executors need no file."""
    with open(tokenizer_file(path), encoding="utf-8") as f:
        return f.read()


class TextEncoder:
    """Encodes texts, and remembers the ids of white-space separated words where that is the same thing.

    A tokenizer that drops white space gives a text the ids of its words, one
    after the other.  Most words of a corpus are repeats, so looking them up
    saves nearly all of the work.  The memory takes about ``most_bytes``, so
    sentences written without spaces can't fill a worker.  It has two halves:
    once the newer one is full, the older is dropped, and with it the words that
    did not come up again in the meantime.

    New words are taken apart further where the tokenizer allows it: letters in
    lower case, then closing punctuation.  Words of letters are encoded many at
    a time, as each of them ends in the only token with the end-of-word suffix.
    """

    def __init__(self, definition: str, most_bytes: int = MEMORY_BYTES):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.dtype = np.dtype("<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self._words: dict[bytes, bytes] = {}
        self._older: dict[bytes, bytes] = {}
        self._most, self._taken = most_bytes, 0
        apart = [i for part in ("ab", "c.", "D") for i in self._ids([part])[0]]
        self._by_word = self._ids([" ab \n\tc.  \r\x0b\x0cD\n"])[0] == apart
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._ends = np.zeros(self._tokenizer.get_vocab_size(), bool)
        self._ends[[i for t, i in self._tokenizer.get_vocab().items() if suffix and t.endswith(suffix)]] = True
        self._by_part = bool(suffix) and all(self._ids(["Ab" + m])[0] == self._ids(["ab"])[0] + self._ids([m])[0]
                                             for m in map(chr, _MARKS))

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode(self, words: list[bytes]) -> list[bytes]:
        return [np.array(i, self.dtype).tobytes() for i in self._ids([w.decode() for w in words])]

    def _encode_letters(self, words: list[bytes]) -> list[bytes]:
        """As :meth:`_encode`, for words of letters only."""
        ids = np.array(self._ids([b" ".join(words).decode()])[0], self.dtype)
        ends = np.flatnonzero(self._ends[ids]) + 1
        if len(ends) != len(words):  # each word has one end at least, so an equal number means one each
            return self._encode(words)
        cuts, joined = [0, *(ends * self.dtype.itemsize).tolist()], ids.tobytes()
        return [joined[a:b] for a, b in zip(cuts, cuts[1:])]

    def _learn(self, fresh: set[bytes]) -> None:
        """Add the ids of new words to the memory."""
        words, whole, cores, letters, others = self._words, [], [], set(), set()
        known = len(words)
        for w in fresh:
            letter = w.rstrip(_MARKS) if self._by_part else b""
            if not letter.decode().isalpha() or (len(letter) < len(w) and letter[-1] > 127):  # may end in a loose accent
                others.add(w)
                continue
            core = letter.lower()
            if core == w:
                letters.add(w)
            else:
                whole.append(w)
                cores.append(core)
        letters.update(core for core in cores if core not in words)
        others.update(marks for marks in {w[len(core):] for w, core in zip(whole, cores)} if marks not in words)
        for new, encode, many in ((list(letters), self._encode_letters, 1000), (list(others), self._encode, 10_000)):
            for lo in range(0, len(new), many):
                words.update(zip(new[lo:lo + many], encode(new[lo:lo + many])))
        for w, core in zip(whole, cores):
            words[w] = words[core] + words[w[len(core):]]
        self._taken += (len(words) - known) * ENTRY_BYTES + 3 * sum(map(len, fresh))

    def __call__(self, texts: pa.Array | list[str | None]) -> list[bytes]:
        """Each text's ids as little-endian numbers of ``dtype``; a null text has none."""
        texts = pc.fill_null(pa.array(texts, pa.string()) if isinstance(texts, list) else texts, "")
        if not self._by_word:
            return [np.array(i, self.dtype).tobytes() for i in self._ids(texts.to_pylist())]
        split = pc.ascii_split_whitespace(texts.cast(pa.large_string()))  # with empty words at blank ends
        used = split.flatten().dictionary_encode()
        distinct = used.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()
        which = used.indices.to_numpy()
        if 2 * self._taken > self._most:
            self._older, self._words, self._taken = self._words, {}, 0
        words = self._words
        found = list(map(words.get, distinct))  # one look-up per word: with a large memory each takes its time
        if self._older and None in found:
            again = {w: self._older[w] for w, ids in zip(distinct, found) if ids is None and w in self._older}
            words.update(again)
            self._taken += len(again) * ENTRY_BYTES + 3 * sum(map(len, again))
            found = [again.get(w) if ids is None else ids for w, ids in zip(distinct, found)]
        if None in found:
            self._learn({w for w, ids in zip(distinct, found) if ids is None})
            found = [words[w] if ids is None else ids for w, ids in zip(distinct, found)]
        # Word after word, copy its ids from where they stand in the joined ids of the distinct words.
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // self.dtype.itemsize
        ids, count = np.frombuffer(b"".join(found), self.dtype), sizes[which]
        ends = np.cumsum(count)
        shift = (np.cumsum(sizes) - sizes)[which] - (ends - count)
        joined = ids[np.repeat(shift, count) + np.arange(len(shift) and ends[-1])].tobytes()
        cuts = (np.append(0, ends)[split.offsets.to_numpy()] * self.dtype.itemsize).tolist()
        return [joined[a:b] for a, b in zip(cuts, cuts[1:])]


@lru_cache(maxsize=2)
def encoder(definition: str) -> TextEncoder:
    """The worker process's encoder for a tokenizer, kept from task to task."""
    return TextEncoder(definition)


def id_width(definition: str) -> np.dtype:
    """The number type that :class:`TextEncoder` uses for this tokenizer."""
    return encoder(definition).dtype
