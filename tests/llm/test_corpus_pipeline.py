"""The whole pipeline on a small corpus: every stage's decision shows in the packed result."""

from __future__ import annotations

import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import ODD
from weft.llm.tokenizing import tokenizer_file

SYLLABLES = ["ka", "lo", "mi", "ter", "ran", "sol", "vek", "do", "lu", "pim", "ost", "er"]


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randrange(1, 4))) for _ in range(n))


def test_all_stages(spark, tmp_path):
    rng = random.Random(8)
    good = [prose(rng, 150) for _ in range(30)]
    copied, passage, item = good[3] + " extra", prose(rng, 80), prose(rng, 30)
    texts = [*good, copied, f"{prose(rng, 90)} {passage}", f"{passage} {prose(rng, 90)}", f"{prose(rng, 200)} {item} {prose(rng, 60)}",
             "### $$$ " * 60, *ODD]
    docs = [(i, t, "en", "x", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("q1", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = corpus_pipeline.run(spark, str(tmp_path)).orderBy("doc_id", "start").collect()
    tokenizer = Tokenizer.from_file(tokenizer_file(None))
    ids: dict[int, list[int]] = {}
    for r in rows:
        ids.setdefault(r["doc_id"], []).extend(np.frombuffer(r["ids"], "<u2").tolist())
    tokens = lambda text: tokenizer.encode(text, add_special_tokens=False).ids + [1]
    assert set(ids) == set(range(34)) - {30}  # junk, odd texts and the near copy are gone
    assert all(ids[i] == tokens(good[i]) for i in range(30))
    assert ids[31] == tokens(texts[31]) and ids[32] == tokens(texts[32].removeprefix(passage + " "))  # the passage stays once
    words = texts[33].split()
    assert ids[33] == tokens(" ".join(words[:200] + words[230:]))  # without the benchmark item


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
