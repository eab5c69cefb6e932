"""The toxicity lexicon: folding, exceptions, learning on invented words, and held-out accuracy."""

from __future__ import annotations

import random

from tests.llm.corpora import ODD
from weft.llm.toxicity import Lexicon, document_toxicity, folded_words, learn_lexicon, weight_for_length, with_toxicity


def test_folding():
    assert folded_words("1d1OT, Ｉdiot іdіоt") == ["idiot"] * 3  # digits, full-width and Cyrillic letters
    assert folded_words("réel, Réel!") == ["réel"] * 2
    assert folded_words(None) == folded_words(" !? ") == []


def test_entries_exceptions_and_length():
    matcher = Lexicon({"trash ": 2.0, "idio": 3.0}, ["Trash can", "white trash"]).matcher()
    weight = lambda text: weight_for_length(text, matcher)
    assert weight("trash") == 2 and weight("trash trash idiocy") == 5
    assert weight("trashy video") == 0  # only whole words, and only beginnings
    assert weight("the TRASH can") == weight("white trash") == 0 and weight("trash can trash") == 2
    assert weight("trash " + "a " * 399) == 1
    assert weight_for_length("trash", Lexicon().matcher()) == weight("") == weight(None) == 0


def test_learns_whole_words_and_stems(spark):
    rng = random.Random(4)
    words = [f"{a}{b}{c}" for a in ("ka", "lo", "mi", "ter") for b in ("ran", "sol", "vek") for c in ("", "do", "lu", "pim")]
    rows = []
    for i in range(900):
        text, toxic = rng.choices(words, k=60), int(i % 6 == 0)
        if toxic:  # made-up insults: one word in one form, one stem with many endings
            text[rng.randrange(60)], text[rng.randrange(60)] = "grobnik", "zuzza" + rng.choice(words)
        rows.append((" ".join(text), toxic, 1.0))
    rows += [(t, None, 0.0) for t in ODD] + [(rows[0][0], 1, 1.0)] * 50 + [(None, 0, 0.0)]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id int, text string, toxic int, score double")
    lexicon = learn_lexicon(docs.drop("toxic"), docs.drop("text"))
    assert set(lexicon.weights) == {"grobnik ", "zuzza"}
    scored = with_toxicity(docs, lexicon)
    assert scored.columns == docs.columns  # an older score is replaced
    assert scored.where("toxic = 1 and score < 0.5 or toxic = 0 and score >= 0.5").count() == 0
    assert scored.where("score is null or not score between 0 and 1").count() == 0


def test_without_labels_everything_is_clean(spark):
    docs = spark.createDataFrame([(1, "some text", None), (None, "other", 0), (2, None, 1)], "doc_id long, text string, toxic int")
    assert with_toxicity(docs, learn_lexicon(docs, docs)).where("score >= 0.5").count() == 0
    empty = docs.limit(0)
    assert with_toxicity(empty, learn_lexicon(empty, empty)).count() == 0


def test_held_out_labels(spark, data_root):
    found = document_toxicity(spark, f"{data_root}/sf0.1").where("held_out")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").select("doc_id", "toxic")
    n = {(r["toxic"], r["predicted"]): r["count"] for r in found.join(labels, "doc_id").groupBy("toxic", "predicted").count().collect()}
    assert n[1, 1] / (n[1, 1] + n[1, 0]) > 0.85 and n.get((0, 1), 0) / n[0, 0] < 0.01
