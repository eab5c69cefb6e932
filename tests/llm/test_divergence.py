"""Source divergence against a plain comparison of all sources and terms."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from tests.llm.corpora import ODD
from weft.llm import divergence
from weft.llm.divergence import document_source_divergence, source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def expected(rows, min_docs=3, top=200):
    counts, held, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]
        counts[lang, source].update(terms)
        held[lang].update(set(terms))
        sources[lang].add(source)
    out = []
    for lang, names in sources.items():
        kept = [t for t, n in held[lang].items() if n >= min_docs]

        def share(c):
            size = sum(c[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (c[t] + 1) // size for t in kept}

        whole = share(sum((counts[lang, s] for s in names), Counter()))
        shares = {s: share(counts[lang, s]) for s in names}
        for s, p in shares.items():
            pairs = [(-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), o.encode()) for o, q in shares.items() if o != s]
            terms = [(-((p[t] - whole[t]) ** 2 // whole[t]), t.encode()) for t in kept if counts[lang, s][t] and p[t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, item.decode(), -v, rank) for rank, (v, item) in enumerate(found, 1)]
    return sorted(out)


def rows(seed, n=400, sources=9):
    rng = random.Random(seed)
    words = [chr(97 + i % 26) * (1 + i // 26) for i in range(150)] + ["É", "Éa", "Ärger", "中文", "Word", "word", "x1y"]
    out = [(t, "en", "odd") for t in ODD] + [("alone", None, None), (None, "xx", "a"), ("", "xx", "b"), (None, None, "z")]
    for _ in range(n):
        source = rng.randrange(sources)
        out.append((" ".join(rng.choices(words, [1 + (i * (source + 1)) % 7 for i in range(len(words))], k=rng.randrange(40))),
                    rng.choice(["en", "en", "en", "de"]), f"s{source}"))
    return out


@pytest.mark.parametrize("source_block, term_block", [(32, 16384), (2, 20)])
def test_equals_a_plain_comparison(spark, monkeypatch, source_block, term_block):
    monkeypatch.setattr(divergence, "SOURCE_BLOCK", source_block)
    monkeypatch.setattr(divergence, "TERM_BLOCK", term_block)
    made = rows(5)
    docs = spark.createDataFrame([(*r, i, "x") for i, r in enumerate(made)], "text string, lang string, source string, n int, term string")
    assert sorted(map(tuple, source_divergence(docs.repartition(7), top=15).collect())) == expected(made, top=15)


def test_job_on_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("text", "lang", "source")
    assert sorted(map(tuple, document_source_divergence(spark, sf0001).collect())) == expected([tuple(r) for r in docs.collect()])


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
