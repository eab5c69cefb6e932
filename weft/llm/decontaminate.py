"""Find and cut passages of benchmark items out of training documents.

The items form one generalised suffix automaton over their words: a state for
every set of word sequences that end at the same places.  Each document's words
stream through it, and the longest match so far says at every word whether a
window of an item ends there.  Words that no item has are told apart for whole
batches at once, so only stretches of known words are walked one by one.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.llm.key_match import free_name
from weft.llm.text_arrays import ALPHANUMERIC, hashed_words
from weft.session import carry_folder, materialize, release
from weft.sources.tables import table_path


@dataclass
class ItemAutomaton:
    """Suffix automaton of item word sequences; state 0 is the empty match.

    ``window``: how many words in a row count as a passage.  An item with fewer
    words counts as a passage when all of them stand in a row.
    """

    window: int
    step: list[dict[int, int]] = field(default_factory=lambda: [{}])
    link: list[int] = field(default_factory=lambda: [-1])
    length: list[int] = field(default_factory=lambda: [0])
    items: dict[int, set[str]] = field(default_factory=dict)
    short: dict[int, list[tuple[int, str | None]]] = field(default_factory=dict)

    def _state(self, length: int, step: dict[int, int], link: int) -> int:
        self.step.append(step)
        self.link.append(link)
        self.length.append(length)
        return len(self.link) - 1

    def _split(self, parent: int, word: int) -> int:
        """The state for ``parent`` followed by ``word`` that holds nothing longer."""
        child = self.step[parent][word]
        if self.length[child] == self.length[parent] + 1:
            return child
        exact = self._state(self.length[parent] + 1, dict(self.step[child]), self.link[child])
        self.link[child] = exact
        while parent >= 0 and self.step[parent].get(word) == child:
            self.step[parent][word] = exact
            parent = self.link[parent]
        return exact

    def _extend(self, last: int, word: int) -> int:
        if word in self.step[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.step[last]:
            self.step[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    @classmethod
    def of(cls, items: list[tuple[str | None, list[int]]], window: int) -> ItemAutomaton:
        a = cls(window)
        for _, words in items:
            last = 0
            for w in words:
                last = a._extend(last, w)
        for name, words in items:  # say which items each window belongs to
            state = 0
            for n, w in enumerate(words, 1):
                state = a.step[state][w]
                if n >= window:
                    a.items.setdefault(a._window_state(state), set()).update([name] if name is not None else [])
            if 0 < len(words) < window:
                while a.length[a.link[state]] >= len(words):
                    state = a.link[state]
                a.short.setdefault(state, []).append((len(words), name))
        return a

    def _window_state(self, state: int) -> int:
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def hits(self, words: list[int]) -> tuple[list[tuple[int, int]], set[str]]:
        """``spans, items``: the word ranges that passages cover, and the items they come from."""
        state = matched = 0
        spans, found = [], set()
        for at, w in enumerate(words, 1):
            while state and w not in self.step[state]:
                state = self.link[state]
                matched = self.length[state]
            if w not in self.step[state]:
                continue
            state, matched = self.step[state][w], matched + 1
            if matched >= self.window:
                spans.append((at - self.window, at))
                found |= self.items[self._window_state(state)]
            above = state if self.short else 0
            while above:
                for n, name in self.short.get(above, ()):
                    if n <= matched:
                        spans.append((at - n, at))
                        found |= {name} - {None}
                above = self.link[above]
        return spans, found


# Text of the items in one automaton.  An automaton takes about a hundred times as much memory, in every worker.
PART_BYTES = 2 << 20

PASSAGES = "n_words long, n_hit long, items array<string>, rest string, hits array<int>"


def with_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, text: str = "text", item_id: str = "item_id",
                  part_bytes: int = PART_BYTES) -> DataFrame:
    """Add ``passages``: ``n_words, n_hit, items, rest, hits`` of each text.

    Words are runs of ASCII letters and digits and all characters beyond ASCII,
    with A-Z lower-cased.  ``n_hit`` counts words inside an occurrence of
    ``window`` consecutive words of an item (of a shorter item, all its words);
    ``items`` are the ids of those items, ``rest`` is the text without the hit
    words and what stands between them, null if nothing was hit.  A null text
    has no words; items without words or with a null text match nothing; items
    with a null id are found but not listed.  ``hits`` holds, for each run of hit
    words, the position of its first word and the position after its last one.

    The automaton goes to every task.  A benchmark of more than ``part_bytes``
    is therefore searched part by part: each pass over the documents has the
    automaton of one part, and adds its hits to those written by the pass
    before.  Items stay whole, so a single longer item makes a larger part.
    """
    items = benchmark.select(F.col(item_id).cast("string").alias("item"), F.col("text").alias("body"))
    size = items.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    if size <= part_bytes:
        return docs.withColumn("passages", _search(items, window)(F.col(text), *_nothing_yet()))
    parts = -(-2 * size // part_bytes)  # half full on average, as hashing fills them unevenly
    found = docs.select(F.struct("*").alias("row"), F.col(text).alias("body"))
    earlier, written = _nothing_yet(), None
    for part in range(parts):
        search = _search(items.where(F.pmod(F.xxhash64("body"), F.lit(parts)) == part), window)
        found = materialize(found.withColumn("passages", search(F.col("body"), *earlier)), "passages")
        release(written)
        written, earlier = found, (F.col("passages.hits"), F.col("passages.items"))
    return carry_folder(found.select(*[F.col(f"row.`{c}`") for c in docs.columns if c != "passages"], "passages"), found)


def _nothing_yet() -> tuple[Column, Column]:
    """The hits and items before the first search."""
    return F.lit(None).cast("array<int>"), F.lit(None).cast("array<string>")


def _search(benchmark: DataFrame, window: int):
    """A function of text, earlier hits and their items that gives the passages of the items in ``benchmark`` and the earlier ones."""
    rows = benchmark.collect()
    words = hashed_words(pa.array([r["body"] for r in rows], pa.string()), lower=True, inside=ALPHANUMERIC)
    vocabulary, ids = np.unique(words.hashes, return_inverse=True)
    items = [(r["item"], ids[a:b].tolist()) for r, a, b in zip(rows, words.first, words.first[1:])]
    automaton = ItemAutomaton.of(items, window)
    least = min([window, *(len(w) for _, w in items if w)])

    @F.pandas_udf(PASSAGES)
    def search(texts: pd.Series, hits: pd.Series, names: pd.Series) -> pd.DataFrame:
        out = [(0, 0, [], None, [])] * len(texts)
        for lo in range(0, len(texts), 500):
            part = texts.iloc[lo:lo + 500]
            words = hashed_words(pa.array(part, pa.string()), lower=True, inside=ALPHANUMERIC)
            at = np.searchsorted(vocabulary, words.hashes)
            at[at == len(vocabulary)] = 0
            known = vocabulary[at] == words.hashes if len(vocabulary) else np.zeros(len(at), bool)
            breaks = np.zeros(len(at) + 1, bool)
            breaks[words.first] = True
            begins = np.flatnonzero(known & (breaks[:-1] | ~np.r_[False, known[:-1]]))
            ends = np.flatnonzero(known & (breaks[1:] | ~np.r_[known[1:], False])) + 1
            long_enough = ends - begins >= least
            edge = np.zeros(len(at) + 1, np.int64)
            found: dict[int, set[str]] = {}
            for a, b in zip(begins[long_enough], ends[long_enough]):
                spans, from_items = automaton.hits(at[a:b].tolist())
                for s, e in spans:
                    edge[a + s] += 1
                    edge[a + e] -= 1
                if spans:
                    found.setdefault(int(np.searchsorted(words.first, a, "right")) - 1, set()).update(from_items)
            for i, earlier in enumerate(hits.iloc[lo:lo + 500]):
                if earlier is not None and len(earlier):
                    found.setdefault(i, set()).update(names.iat[lo + i])
                    np.add.at(edge, words.first[i] + np.asarray(earlier[::2]), 1)
                    np.add.at(edge, words.first[i] + np.asarray(earlier[1::2]), -1)
            hit = np.cumsum(edge)[:-1] > 0
            for i, n in enumerate(words.counts):
                out[lo + i] = (int(n), 0, [], None, [])
            for i, all_names in found.items():
                mine = slice(words.first[i], words.first[i + 1])
                runs = np.flatnonzero(np.diff(np.r_[False, hit[mine], False].astype(np.int8)))
                out[lo + i] = (int(words.counts[i]), int(hit[mine].sum()), sorted(all_names),
                               _without(part.iat[i], words.starts[mine] - words.offsets[i],
                                        words.ends[mine] - words.offsets[i], hit[mine]), runs.tolist())
        return pd.DataFrame(out, columns=["n_words", "n_hit", "items", "rest", "hits"])

    # A filter on the result would otherwise run a deterministic function a second time, in a worker of its own.
    return search.asNondeterministic()


def _without(text: str, starts: np.ndarray, ends: np.ndarray, hit: np.ndarray) -> str:
    """The text without each run of hit words, from the first word's start to the last one's end."""
    data, out, done = text.encode(), [], 0
    first = np.flatnonzero(hit & ~np.r_[False, hit[:-1]])
    last = np.flatnonzero(hit & ~np.r_[hit[1:], False])
    for a, b in zip(starts[first], ends[last]):
        out.append(data[done:a])
        done = b
    return b"".join([*out, data[done:]]).decode()


def remove_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, text: str = "text",
                              most_share: float = 0.5, part_bytes: int = PART_BYTES) -> DataFrame:
    """``docs`` without benchmark passages; a document with more than ``most_share`` of its words in them goes."""
    name = free_name(docs, "row")
    found = with_passages(docs.select(F.struct("*").alias(name), F.col(text).alias("body")), benchmark, window, "body",
                          part_bytes=part_bytes)
    kept = found.where(F.col("passages.n_hit") <= most_share * F.col("passages.n_words"))
    return kept.select(*[F.coalesce("passages.rest", f"{name}.{c}").alias(c) if c == text else F.col(f"{name}.`{c}`")
                         for c in docs.columns])


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document: how many of its words are benchmark passages, and of how many items."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    found = with_passages(docs, spark.read.parquet(table_path(data_dir, "benchmark"))).select("doc_id", "passages.*")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
