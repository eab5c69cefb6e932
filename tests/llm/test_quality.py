"""Quality metrics against a plain-Python count, and the vote model on documents of known kind."""

from __future__ import annotations

import os
import re
from collections import Counter

from pyspark.sql import functions as F

from tests.llm.corpora import corpus, frame, sentence
from weft.llm.quality import document_quality, keep_good_documents, quality_metrics

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counted(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    inside = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 8)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(inside))


def test_metrics_match_a_plain_count(spark):
    rows = corpus(3) + [(9001, "a b c d e f g h " * 5 + "z"), (9002, "q " * 30), (9003, "l one\nl one\n\nl one \n")]
    got = {r[0]: tuple(r[1:]) for r in quality_metrics(frame(spark, rows).drop("q")).select(
        "doc_id", "q.n_words", "q.word_chars", "q.n_symbols", "q.n_dup_lines", "q.n_repeat_words").collect()}
    assert got == {i: counted(t) for i, t in rows}


def test_votes_keep_prose_and_reject_junk(spark):
    import random
    rng = random.Random(5)
    prose = [(i, sentence(rng, 120, 3000)) for i in range(80)]
    junk = [(100 + i, " ".join(f"{w}{'#$' if i % 2 else '|'}" for w in sentence(rng, 90, 3000).upper().split()))
            for i in range(20)]
    df = frame(spark, prose + junk + [(500, None), (501, "too short")])
    kept = keep_good_documents(df)
    assert kept.columns == df.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, _ in prose}


def test_an_empty_table_gives_no_rows(spark):
    assert keep_good_documents(frame(spark, [])).count() == 0


def test_verdicts_agree_with_the_quality_labels(spark, data_root):
    """The labels are held out: nothing in the model reads them."""
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    r = document_quality(spark, folder).join(labels, "doc_id").agg(
        F.avg(F.when(F.col("quality") == 1, F.col("kept").cast("int"))).alias("good_kept"),
        F.avg(F.when(F.col("quality") == 0, F.col("kept").cast("int"))).alias("bad_kept")).first()
    assert r.good_kept > 0.95 and r.bad_kept < 0.3, r
