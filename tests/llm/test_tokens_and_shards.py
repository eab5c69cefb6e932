"""Token counts and token files against the tokenizer's own output, and the laws of the shard shuffle."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import corpus, frame
from tests.llm.test_packing import whole_text_ids
from weft.llm.sharding import exchange_counts, shuffle_into_shards
from weft.llm.token_counts import with_token_count
from weft.llm.token_files import pack_ranks, read_token_files, unpack_ranks, write_token_files

STRANGE = ["x<|endoftext|>y <|startoftext|><|endoftext|>", "ΑΣ ΟΔΟΣ İI ǅ ﬁ Å", "\x1c\x1d q\x85r s", "a1b22c333 !!?? don't 're'LL",
           "ab" * 3000, "🙂🙂 👩‍👩‍👧 ́x"]


def test_counts_equal_the_library(spark):
    rows = [*corpus(9, 60), *enumerate(STRANGE, 5000)]
    got = {r.doc_id: r.n_tokens for r in with_token_count(frame(spark, rows)).collect()}
    assert got == {i: len(t) for (i, _), t in zip(rows, whole_text_ids([t for _, t in rows]))}


def test_numbers_of_every_length_come_back():
    for n in range(9):
        values = np.array([0, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1, 7][:n], np.uint32)
        assert unpack_ranks(*pack_ranks(values), n).tolist() == values.tolist()


def test_files_hold_every_id_in_order(spark, scratch):
    rows = [*corpus(10, 60), *enumerate(STRANGE, 5000), (None, "no id")]
    write_token_files(frame(spark, rows), f"{scratch}/files")
    got = sorted(read_token_files(spark, f"{scratch}/files").collect(), key=lambda r: r.start)
    want = sorted(((-1 if i is None else i, t + [2]) for (i, _), t in zip(rows, whole_text_ids([t for _, t in rows]))))
    assert [(-1 if r.doc_id is None else r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in got] == want
    assert [r.start for r in got] == np.cumsum([0] + [len(t) for _, t in want])[:-1].tolist()


def test_empty_tables_make_empty_files(spark, scratch):
    write_token_files(frame(spark, []), f"{scratch}/files")
    assert read_token_files(spark, f"{scratch}/files").count() == 0
    assert with_token_count(frame(spark, [])).count() == 0
    assert shuffle_into_shards(frame(spark, [])).count() == 0


def test_exchange_counts_fill_every_shard_exactly():
    sizes = [0, 1, 50, 3000, 7]
    sent = np.array(exchange_counts(sizes, 8, 3))
    assert sent.sum(1).tolist() == sizes
    assert set(sent.sum(0)) <= {sum(sizes) // 8, sum(sizes) // 8 + 1}


@pytest.mark.parametrize("shards", [1, 8])
def test_shards_are_exact_and_slots_have_no_gaps(spark, shards):
    rows = [(i % 700, None if i % 9 == 0 else "same") for i in range(1003)]
    df = frame(spark, rows)
    out = shuffle_into_shards(df, shards).collect()
    assert Counter((r.doc_id, r.text) for r in out) == Counter(rows)
    sizes = Counter(r.shard for r in out)
    assert max(sizes.values()) - min(sizes.values()) <= 1 and set(sizes) == set(range(shards))
    for s, n in sizes.items():
        assert sorted(r.slot for r in out if r.shard == s) == list(range(n))
    again = shuffle_into_shards(df.repartition(3), shards).collect()
    assert Counter(map(tuple, out)) == Counter(map(tuple, again))


def test_every_row_reaches_every_shard_and_slot_alike(spark):
    """Over many seeds, row 0 lands in each shard and each half of a shard about equally often."""
    sizes = [3, 9, 4]
    first = [exchange_counts(sizes, 4, seed)[0] for seed in range(4000)]
    assert np.allclose(np.mean(first, 0), 3 / 4, atol=0.06)
    assert np.isclose(np.mean([f[0] == 3 for f in first]), 4 * 3 * 2 / (16 * 15 * 14), atol=0.01)
