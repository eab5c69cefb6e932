"""Repeated byte strings against a brute-force search, and the suffix sort against Python's own."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import corpus, frame
from weft.llm import suffixes
from weft.llm.key_match import codes
from weft.llm.suffixes import excerpt_rows, frequent_anchors, remove_repeated_bytes, sorted_classes
from weft.session import materialize


@pytest.mark.parametrize("length", [5, 16, 40])
def test_classes_are_those_of_a_plain_sort(length):
    rng = random.Random(length)
    text = b"".join(rng.choice([b"ab", b"abab" * 9, b"\x00\xff", b"b" * 30]) for _ in range(60)) + b"z" * length
    starts = np.array(rng.sample(range(len(text) - length), 300))
    got = list(sorted_classes(text, starts, length))
    strings = [{text[starts[i]:starts[i] + length] for i in same} for same in got]
    assert all(len(s) == 1 for s in strings)
    assert [min(s) for s in strings] == sorted({text[s:s + length] for s in starts.tolist()})
    assert sorted(i for same in got for i in same) == list(range(len(starts)))


def searched(rows, window):
    first, out = {}, {}
    for i, text in sorted(rows):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for s in range(len(data) - window + 1):
            if first.setdefault(data[s:s + window], (i, s)) != (i, s):
                gone[s:s + window] = True
        out[i] = (int(gone.sum()), int((gone & ~np.r_[False, gone[:-1]]).sum()) if len(gone) else 0,
                  bytes(b for b, g in zip(data, gone) if not g))
    return out


@pytest.mark.parametrize("window,seed", [(100, 1), (100, 2), (20, 3)])
def test_matches_a_search_of_all_windows(spark, window, seed):
    line = "This line of invented text stands in many of the documents, a few of which have it twice in a row. \n"
    rows = [(i, t) for i, t in corpus(seed, 60)]
    rows += [(5000 + k, f"{k} {line * (1 + k % 3)} {k * 7}") for k in range(12)] + [(6000, "ü" * 400), (6001, "aé" * 90)]
    got = {r.doc_id: (r.n_removed or 0, r.n_spans or 0, bytes(r.kept))
           for r in remove_repeated_bytes(frame(spark, rows), window).collect()}
    assert got == searched(rows, window)


def test_excerpts_are_exchanged_in_passes_and_deleted(spark, monkeypatch):
    written = []

    def materialized(df, name="round", **options):
        out = materialize(df, name, **options)
        written.append((name, out.count(), out))
        return out

    monkeypatch.setattr(suffixes, "materialize", materialized)
    out = remove_repeated_bytes(frame(spark, corpus(1, 60)))
    assert sum(r.n_removed or 0 for r in out.collect()) > 0
    passes = [n for name, n, _ in written if name == "repeats"]
    assert len(passes) == suffixes.PASSES > 1 and all(passes)
    assert [name for name, _, df in written if getattr(df, "_weft_written_path")] == ["ranges"]  # which the result reads


def test_odd_tables(spark):
    assert remove_repeated_bytes(frame(spark, [])).count() == 0
    out = remove_repeated_bytes(frame(spark, [(None, "x" * 300), (None, None), (2, "x" * 100)]))
    assert sorted((r.doc_id or 0, r.n_removed, len(r.kept)) for r in out.collect()) == [(0, 0, 0), (0, 0, 300), (2, 0, 100)]


def shared_phrase(n, seed):
    """Invented documents that have one phrase in common, each with other words around it."""
    rng = random.Random(seed)
    around = lambda: "".join(rng.choice("abcdefghij ") for _ in range(110))
    return [(i, f"{around()} all rights to this phrase are reserved {around()}") for i in range(n)]


def test_windows_around_a_frequent_phrase_are_spread(spark):
    docs = frame(spark, shared_phrase(6000, 4))
    key = frequent_anchors(docs, "text", 100)
    assert len(key)
    code = F.lit(codes(key, 64, False).tobytes())
    rows = excerpt_rows(docs.withColumn("matches", code), 100, 64, key, "doc_id", "text", "matches")
    load = [r.windows for r in rows.where("body is not null").groupBy("key").agg(F.sum("windows").alias("windows")).collect()]
    assert sum(load) > 100_000 and max(load) < 100


def test_frequent_phrases_match_a_search_of_all_windows(spark, monkeypatch):
    monkeypatch.setattr(suffixes, "MOST_WINDOWS", 60)
    monkeypatch.setattr(suffixes, "SAMPLED", 1)
    rows = [*shared_phrase(40, 5), *((100 + i, t[20 * (i % 3):] + str(i)) for i, t in shared_phrase(12, 5)), *corpus(6, 40)]
    rows = list({i: (i, t) for i, t in rows}.values())
    docs = frame(spark, rows)
    assert len(frequent_anchors(docs, "text", 40))
    got = {r.doc_id: (r.n_removed or 0, r.n_spans or 0, bytes(r.kept)) for r in remove_repeated_bytes(docs, 40).collect()}
    assert got == searched(rows, 40)
    same_place = frame(spark, [(1, shared_phrase(1, 7)[0][1])] * 2)
    assert [r.n_removed or 0 for r in remove_repeated_bytes(same_place, 40).collect()] == [0, 0]
