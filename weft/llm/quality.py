"""Document quality by weak supervision: rules vote, their reliability is estimated, the odds decide.

Each rule votes good or bad, or abstains.  No rule is trusted blindly:
expectation-maximisation over the counts of vote patterns estimates how often
each rule votes which way on good and on bad documents, and a document is kept
when its posterior probability of being good reaches a threshold.

Everything per document is a SQL expression, so the work stays inside Spark's
engine.  What reaches the driver is one row per pattern of votes (at most three
to the power of the number of rules), whatever the size of the corpus.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.session import materialize
from weft.sources.tables import table_path

SEPARATORS = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 8

GOOD, BAD, ABSTAIN = 1, 0, 2


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _repeat_words(codes: Column) -> Column:
    """Number of words in windows of ``WINDOW`` words that occur twice or more."""

    def covered(w: Column) -> Column:
        pairs = F.sort_array(F.transform(w, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return _let(pairs, lambda p: _let(
            F.sort_array(F.transform(
                F.filter(
                    F.transform(p, lambda x, j: F.struct(
                        x["i"].alias("i"),
                        (F.coalesce(F.get(p, j - 1)["h"] == x["h"], F.lit(False))
                         | F.coalesce(F.get(p, j + 1)["h"] == x["h"], F.lit(False))).alias("again"))),
                    lambda x: x["again"]),
                lambda x: x["i"])),
            lambda at: F.aggregate(
                F.transform(at, lambda i, j: F.least(F.coalesce(F.get(at, j + 1) - i, F.lit(WINDOW)), F.lit(WINDOW))),
                F.lit(0), lambda total, n: total + n)))

    windows = F.transform(F.sequence(F.lit(1), F.size(codes) - (WINDOW - 1)),
                          lambda i: F.xxhash64(F.slice(codes, i, WINDOW)))
    return F.when(F.size(codes) < WINDOW, F.lit(0)).otherwise(
        _let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(covered(w))))


def metrics(text: Column) -> Column:
    """A struct of counts over a whole text; a null text counts as empty.

    ``n_words``; ``word_chars``: code points in words; ``n_symbols``; ``n_capitals``;
    ``n_lines``: lines with a word; ``n_dup_lines``: those equal to an earlier line;
    ``n_repeat_words``: words inside an 8-word window found twice or more in the text.
    """
    body = F.coalesce(text, F.lit(""))

    def measured(words: Column) -> Column:
        lines = F.transform(F.filter(F.split(body, "\n"), lambda s: F.trim(F.translate(s, "\t\x0b\x0c\r", "    ")) != ""),
                            lambda s: F.xxhash64(s))
        return _let(lines, lambda ls: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(body, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            F.regexp_count(body, F.lit("[A-Z]")).cast("long").alias("n_capitals"),
            F.size(ls).cast("long").alias("n_lines"),
            (F.size(ls) - F.size(F.array_distinct(ls))).cast("long").alias("n_dup_lines"),
            _let(F.transform(words, lambda w: F.xxhash64(w)), _repeat_words).cast("long").alias("n_repeat_words")))

    return _let(F.filter(F.split(body, SEPARATORS), lambda w: w != ""), measured)


def quality_metrics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``q``, the :func:`metrics` of each text."""
    return docs.withColumn("q", metrics(F.col(text)))


def base_failed(q: Column, least_words: int = 20, most_repeat_pct: int = 30) -> Column:
    """True for a document that is too short or mostly repeats itself; no vote can save it."""
    return (q["n_words"] < least_words) | (100 * q["n_repeat_words"] > most_repeat_pct * q["n_words"])


def _vote(good: Column, bad: Column) -> Column:
    return F.when(good, GOOD).when(bad, BAD).otherwise(ABSTAIN)


def votes(q: Column) -> dict[str, Column]:
    """The rules: each returns ``GOOD``, ``BAD`` or ``ABSTAIN`` from the metrics ``q``."""
    n, chars = F.greatest(q["n_words"], F.lit(1)), F.greatest(q["word_chars"], F.lit(1))
    return {
        "symbols": _vote(100 * q["n_symbols"] <= 2 * n, 100 * q["n_symbols"] > 15 * n),
        "capitals": _vote(10 * q["n_capitals"] <= chars, 10 * q["n_capitals"] > 3 * chars),
        "repeats": _vote(100 * q["n_repeat_words"] <= 5 * n, 100 * q["n_repeat_words"] > 15 * n),
        "lines": _vote(10 * q["n_dup_lines"] <= q["n_lines"], 10 * q["n_dup_lines"] > 4 * q["n_lines"]),
        "word_length": _vote((chars >= 3 * n) & (chars <= 7 * n), (chars < 2 * n) | (chars > 12 * n)),
        "length": _vote(n >= 50, n < 10),
    }


@dataclass(frozen=True)
class VoteModel:
    """``prior``: log odds of good. ``weight[rule][vote]``: what a vote adds to them."""

    prior: float
    weight: dict[str, tuple[float, float, float]]

    def posterior(self, cast: dict[str, Column]) -> Column:
        """Probability that a document is good, given its votes."""
        odds = F.lit(self.prior)
        for rule, vote in cast.items():
            odds = odds + F.element_at(F.array(*map(F.lit, self.weight[rule])), vote + 1)
        return 1 / (1 + F.exp(-odds))


def _estimate(names: list[str], patterns: list[tuple[tuple[int, ...], int]], rounds: int = 200) -> VoteModel:
    """Expectation-maximisation over ``(votes, number of documents)`` pairs.

    Starts from the share of good votes, which ties the two classes to their
    meaning.  One pseudo-document per vote and class keeps every estimate
    finite; the pseudo-documents agree with the vote they stand for, so a rule
    that never varies says nothing.
    """
    belief = []
    for vote, _ in patterns:
        cast = [v for v in vote if v != ABSTAIN]
        belief.append(0.02 + 0.96 * (min(cast) if cast else 1))
    prior, table = 0.0, {}
    for _ in range(rounds):
        good = 1 + sum(n * b for (_, n), b in zip(patterns, belief))
        bad = 1 + sum(n * (1 - b) for (_, n), b in zip(patterns, belief))
        table = {}
        for j, name in enumerate(names):
            counts = [[1.0, 1.0] for _ in range(3)]
            for (vote, n), b in zip(patterns, belief):
                counts[vote[j]][0] += n * b
                counts[vote[j]][1] += n * (1 - b)
            table[name] = tuple(math.log(g / (good + 2)) - math.log(w / (bad + 2)) for g, w in counts)
        fresh = []
        for vote, _ in patterns:
            odds = math.log(good / bad) + sum(table[name][v] for name, v in zip(names, vote))
            fresh.append(1 / (1 + math.exp(-max(-50.0, min(50.0, odds)))))
        prior = math.log(good / bad)
        moved = max((abs(a - b) for a, b in zip(fresh, belief)), default=0.0)
        belief = fresh
        if moved < 1e-6:
            break
    return VoteModel(prior, table)


def vote_pattern(q: Column) -> Column:
    """All votes on a document as one struct; null if the base rules have decided already."""
    return F.when(~base_failed(q), F.struct(*[v.alias(k) for k, v in votes(q).items()]))


def fit_votes(patterns: DataFrame) -> VoteModel:
    """Estimate the rules' reliability from all rows of a frame with one column of vote patterns.

    Rows without a pattern take no part.  An empty frame gives a model that
    keeps whatever no rule objects to.
    """
    # Nulls are left out here: a filter would move below the count and measure every text again.
    rows = [r for r in patterns.toDF("pattern").groupBy("pattern").count().collect() if r["pattern"] is not None]
    names = patterns.schema[0].dataType.names
    return _estimate(names, sorted((tuple(map(int, r["pattern"])), int(r["count"])) for r in rows))


def kept(q: Column, model: VoteModel, least: float = 0.5) -> Column:
    """Whether a document with metrics ``q`` stays: it passes the base rules and is probably good."""
    return ~base_failed(q) & (model.posterior(votes(q)) >= least)


def keep_good_documents(docs: DataFrame, text: str = "text", least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that pass, with their columns unchanged.

    Each text is measured twice, once for the model and once in the filter:
    keeping the measured rows instead would mean writing every text one more
    time.  Both times the metrics stay inside one expression, so the optimizer
    can't copy them to each place that uses them.
    """
    measured = metrics(F.col(text))
    model = fit_votes(docs.select(_let(measured, vote_pattern)))
    return docs.where(_let(measured, lambda q: kept(q, model, least)))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document: its metrics, whether the base rules reject it and whether it is kept."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    measured = materialize(quality_metrics(docs).select("doc_id", "q"), "quality")
    q = F.col("q")
    return measured.select(
        "doc_id", "q.n_words", "q.word_chars", "q.n_symbols", "q.n_dup_lines", "q.n_repeat_words",
        base_failed(q).alias("base_failed"), kept(q, fit_votes(measured.select(vote_pattern(q)))).alias("kept"))
