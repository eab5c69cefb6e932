"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re
import tracemalloc

import pyarrow as pa
import pytest

from tests.llm.corpora import corpus, frame, sentence
from weft.llm import jaccard
from weft.llm.jaccard import keep_one_of_each, near_duplicates
from weft.llm.text_arrays import slices
from weft.session import materialize

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, n):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def components(rows, n, pct):
    sets = {i: shingles(t, n) for i, t in rows}
    root = {i: i for i in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= pct * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(s), find(i)) for i, s in sets.items()}


def chain(seed: int, length: int, steps: int, edit: int) -> list[str]:
    """Texts that each differ from the one before by a run of new words, so only neighbours link."""
    rng = random.Random(seed)
    words, out = sentence(rng, length, 10**6).split(), []
    for k in range(steps):
        out.append(" ".join(words))
        at = (k * edit * 2) % (length - edit)
        words[at:at + edit] = [f"new{rng.random()}" for _ in range(edit)]
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_matches_a_comparison_of_all_pairs(spark, seed):
    rows = corpus(seed, 90)
    rng = random.Random(seed)
    extra = chain(seed, 300, 8, 12) + chain(seed + 9, 1200, 6, 60)
    long = sentence(rng, 900, 10**6)
    extra += [long, long + " " + sentence(rng, 220, 10**6), long + " " + sentence(rng, 230, 10**6)]  # around the limit
    extra += ["a b", "A B", "a b c", "a b c d e", "a b c d e f", *(" ".join("abcdefghij"[:k]) for k in range(5, 11))]
    rows += [(10_000 - i, t) for i, t in enumerate(extra)]
    want = components(rows, 5, 80)
    assert len({c for _, c in want.values()}) < len(rows) - 10
    assert {r.id: (r.n_shingles, r.component_id) for r in near_duplicates(frame(spark, rows)).collect()} == want


def test_one_of_each_group_stays_with_its_columns(spark):
    rows = corpus(4, 50)
    df = frame(spark, [*rows, (None, "no id")])
    out = keep_one_of_each(df)
    assert out.columns == df.columns
    assert {r.doc_id for r in out.collect()} == {c for _, c in components(rows, 5, 80).values()} | {None}


def test_a_similarity_below_the_sketches_reach_is_refused(spark):
    with pytest.raises(ValueError):
        near_duplicates(frame(spark, []), pct=79)


def test_an_empty_table_gives_no_rows(spark):
    assert near_duplicates(frame(spark, [])).count() == 0


def test_of_repeated_rows_one_stays(spark):
    rows = [(1, "one two three four five six"), (2, "seven eight nine"), (3, None), (None, "ten"), (4, "eleven"), (4, "twelve")]
    kept = keep_one_of_each(frame(spark, rows + rows[:4]))
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted([*rows, (None, "ten")], key=str)


@pytest.mark.parametrize("block_shingles", [1_000_000, 300])
def test_every_link_is_counted(spark, monkeypatch, block_shingles):
    monkeypatch.setattr(jaccard._links, "__defaults__", (block_shingles,))
    texts = chain(3, 300, 8, 6) + chain(3, 300, 3, 6) + [t for _, t in corpus(3, 50)]
    sets = [shingles(t, 5) for t in texts]
    want = {i: sum(i != j and bool(a) and 100 * len(a & b) >= 80 * len(a | b) for j, b in enumerate(sets))
            for i, a in enumerate(sets)}
    assert max(want.values()) > 3
    assert {r.id: r.n_links for r in near_duplicates(frame(spark, list(enumerate(texts)))).collect()} == want


def test_a_set_goes_only_to_blocks_that_share_a_key_with_it(spark, monkeypatch):
    rng = random.Random(6)
    passages = [sentence(rng, 50, 10**6) for _ in range(61)]
    texts = [f"{a} {b}" for a, b in zip(passages, passages[1:])]  # each half also stands in a neighbour: one long group, no links
    moved, sources = {}, {}

    def written(df, name="round", **options):
        sources[name] = {re.search(r"/(\w+)-[0-9a-f]{32}/", f)[1] for f in df.inputFiles()}
        out = materialize(df, name, **options)
        moved[name] = out.count() if name == "visits" else None
        return out

    monkeypatch.setattr(jaccard, "materialize", written)
    monkeypatch.setattr(jaccard._links, "__defaults__", (300,))  # 20 blocks
    found = near_duplicates(frame(spark, list(enumerate(texts)))).collect()
    assert all(r.component_id == r.id and r.n_links == 0 for r in found)
    assert 60 <= moved["visits"] <= 5 * 60
    assert "near" in sources["visits"] and "keys" not in sources["visits"]  # a set has far more keys than neighbours


def test_hashing_takes_little_memory_however_much_text_a_task_has():
    texts = pa.array([" ".join(f"w{i * k}" for i in range(2000)) for k in range(400)])
    tracemalloc.start()
    try:
        for part in slices([pa.record_batch({"body": texts})], "body"):
            jaccard._shingles(part.column("body"), 5)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 70 << 20, peak
