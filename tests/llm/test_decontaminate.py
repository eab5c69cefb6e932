"""Benchmark passages against a search for every window of every item."""

from __future__ import annotations

import random
import re

import pytest

from tests.llm.corpora import corpus, frame, sentence
from weft.llm.decontaminate import remove_benchmark_passages, with_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def searched(rows, items, window):
    windows = {}
    for name, text in items:
        w = words(text)
        n = min(window, len(w))
        for s in range(len(w) - n + 1 if n else 0):
            windows.setdefault(tuple(w[s:s + n]), set()).add(name)
    out = {}
    for i, text in rows:
        w = words(text)
        hit, names = set(), set()
        for n in {len(k) for k in windows}:
            for s in range(len(w) - n + 1):
                found = windows.get(tuple(w[s:s + n]))
                if found:
                    hit |= set(range(s, s + n))
                    names |= found
        out[i] = (len(w), len(hit), sorted(map(str, names)))
    return out


@pytest.mark.parametrize("seed", range(3))
def test_matches_a_search_for_every_window(spark, seed):
    rng = random.Random(seed)
    few = lambda n: sentence(rng, n, 3 if seed else 12)  # few different words: matches overlap and nest
    items = [(k, few(rng.randrange(1, 30))) for k in range(25)] + [(90, None), (91, ""), (92, "Één Zwei-drei")]
    items += [(93, items[0][1]), (93, few(12))]
    rows = [*corpus(seed, 30), *((5000 + k, few(rng.randrange(60))) for k in range(40)), (7000, "x één ZWEI, drei")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    for window in (10, 4):
        got = with_passages(frame(spark, rows), bench, window).select("doc_id", "passages.*").collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got} == searched(rows, items, window)


def test_passages_are_cut_and_the_rest_stays(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa"
    rest = "Keep  this,\n({}) and that, and these five words too, then three more."
    df = frame(spark, [(1, rest.format(item.upper())), (2, item), (3, "clean\ttext"), (4, None)])
    out = remove_benchmark_passages(df, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert out.columns == df.columns
    assert {r.doc_id: r.text for r in out.collect()} == {1: rest.format(""), 3: "clean\ttext", 4: None}


def test_a_benchmark_searched_in_parts_gives_the_same_rows(spark):
    rng = random.Random(5)
    items = [(k, sentence(rng, rng.randrange(1, 30), 4)) for k in range(30)] + [(None, "p q r"), (50, None)]
    rows = [*((k, sentence(rng, rng.randrange(80), 4)) for k in range(50)), (60, None), (61, ""), (61, "p q r")]
    docs, bench = frame(spark, rows), spark.createDataFrame(items, "item_id long, text string")
    whole = with_passages(docs, bench)
    parts = with_passages(docs, bench, part_bytes=600)
    assert parts.columns == whole.columns and whole.where("passages.n_hit > 0").count() > 20
    assert sorted(parts.collect(), key=str) == sorted(whole.collect(), key=str)
    cut = remove_benchmark_passages(docs, bench, part_bytes=600).collect()
    assert sorted(cut, key=str) == sorted(remove_benchmark_passages(docs, bench).collect(), key=str)


def test_an_empty_benchmark_hits_nothing(spark):
    df, none = frame(spark, [(1, "a b c")]), spark.createDataFrame([], "item_id long, text string")
    assert with_passages(df, none).first()["passages"]["n_hit"] == 0
    assert with_passages(frame(spark, []), none).count() == 0


def test_a_filter_on_the_result_does_not_search_twice(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    items = spark.createDataFrame([("x", "b c")], "item_id string, text string")
    plan = remove_benchmark_passages(docs, items)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
