"""Repeated word passages against a brute-force search of all windows."""

from __future__ import annotations

import re

import pytest

from tests.llm.corpora import corpus, frame, sentence
from weft.llm.repeats import remove_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def removed_by_search(rows, window):
    first = {}
    words = {i: WORD.findall(t or "") for i, t in rows}
    for i, w in sorted(words.items()):
        for s in range(len(w) - window + 1):
            first.setdefault(tuple(w[s:s + window]), i)
    out = {}
    for i, w in words.items():
        gone = {j for s in range(len(w) - window + 1) if first[tuple(w[s:s + window])] < i for j in range(s, s + window)}
        out[i] = (len(gone), [x for j, x in enumerate(w) if j not in gone])
    return out


@pytest.mark.parametrize("window,seed", [(50, 1), (50, 2), (7, 3), (8, 4)])
def test_matches_a_search_of_all_windows(spark, window, seed):
    rows = corpus(seed, 70)
    got = {r.doc_id: (r.n_removed, (r.text or "").split() if r.n_removed else WORD.findall(r.text or ""))
           for r in remove_repeats(frame(spark, rows), window).collect()}
    want = removed_by_search(rows, window)
    assert sum(n for n, _ in want.values()) > 0
    assert got == want


def test_columns_stay_and_untouched_texts_keep_their_white_space(spark):
    rows = corpus(6, 40)
    df = frame(spark, rows).withColumnRenamed("key", "matches")
    out = remove_repeats(df)
    assert out.columns == df.columns + ["n_removed"]
    assert all(r.text == dict(rows)[r.doc_id] for r in out.collect() if not r.n_removed)


def test_rows_without_an_id_stay_whole_and_rows_with_one_id_are_one_document(spark):
    import random
    text = sentence(random.Random(1), 80, 10**6)
    got = remove_repeats(frame(spark, [(None, text), (3, text), (3, text), (5, text)])).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in got) == [(0, 0), (3, 0), (3, 0), (5, 80)]


def test_an_empty_table_gives_no_rows(spark):
    assert remove_repeats(frame(spark, [])).count() == 0
