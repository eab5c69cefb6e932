"""Packed sequences hold every id once, without gaps and with little padding; ids equal the tokenizer's."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpora import corpus, frame, sentence
from weft.llm.packing import first_fit_decreasing, pack_documents
from weft.llm.tokenizing import TextEncoder, read_tokenizer


def whole_text_ids(texts, name="word_bpe_49k.json"):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_remembered_words_give_the_ids_of_the_whole_text(name):
    texts = [t for _, t in corpus(8, 60)] + ["á ́b  c d e", "x<|endoftext|>y <|endoftext|>", "\x1c\x1d\x85 q"]
    encode = TextEncoder(read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name)), most_bytes=100_000)
    for _ in range(2):
        assert [np.frombuffer(b, encode.dtype).tolist() for b in encode(texts)] == whole_text_ids(texts, name)


def test_a_word_that_comes_up_again_stays_in_a_full_memory():
    encode = TextEncoder(read_tokenizer(None), most_bytes=50_000)
    learn, learned = encode._learn, []
    encode._learn = lambda fresh: (learned.extend(fresh), learn(fresh))
    rng = random.Random(4)
    texts = ["often " + "".join(rng.choices("abcdefgh", k=9)) + " " + sentence(rng, 20, 10**6) for _ in range(300)]
    assert [np.frombuffer(encode([t])[0], encode.dtype).tolist() for t in texts] == whole_text_ids(texts)
    assert learned.count(b"often") == 1 and len(encode._words) + len(encode._older) < len(learned)


def test_the_tree_places_like_a_plain_first_fit_decreasing():
    lengths = np.array([random.Random(1).randrange(1, 101) for _ in range(500)])
    room, want = [], {}
    for i in sorted(range(500), key=lambda i: -lengths[i]):
        b = next((b for b, r in enumerate(room) if r >= lengths[i]), len(room))
        room += [100] * (b == len(room))
        want[i] = (b, 100 - room[b])
        room[b] -= lengths[i]
    bins, offsets = first_fit_decreasing(lengths, 100)
    assert dict(enumerate(zip(bins.tolist(), offsets.tolist()))) == want


def test_sequences_hold_every_id_once(spark):
    rows = [*corpus(2, 80), (7, sentence(random.Random(1), 3000, 10**6)), (None, "no id"), (7, "same id")]
    pieces = pack_documents(frame(spark, rows), length=256).collect()
    ids = {}
    for p in sorted(pieces, key=lambda p: p.start):
        got = np.frombuffer(p.ids, "<u2").tolist()
        assert len(got) == p.length
        ids.setdefault((p.doc_id, p.doc_tokens), []).extend(got)
    assert sorted(ids.values()) == sorted(i + [1] for i in whole_text_ids([t for _, t in rows]))
    filled = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled.get(p.sequence_id, 0)
        filled[p.sequence_id] = p.offset + p.length
    assert max(filled.values()) <= 256
    assert sum(filled.values()) > 0.97 * 256 * (len(filled) - 1)


def test_an_empty_table_gives_no_rows(spark):
    assert pack_documents(frame(spark, [])).count() == 0


def test_long_documents_are_dealt_to_groups_of_a_few_thousand_pieces(spark):
    docs = frame(spark, [(i, sentence(random.Random(i), 20_000, 10**6)) for i in range(12)])
    sizes = [r["count"] for r in pack_documents(docs, length=16).groupBy(F.shiftright("sequence_id", 32)).count().collect()]
    assert sum(sizes) > 20_000 and max(sizes) < 8000
