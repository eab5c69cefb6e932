"""Score texts for toxicity by a weighted lexicon.

Labelled documents show which words and word beginnings stand mostly in toxic
texts, and how strongly.  Beginnings matter where a language builds many forms
from one stem.  An Aho-Corasick automaton finds all entries in one pass over a
text, after look-alike letters and digits standing for letters are folded, so
that ``1d1ot`` counts as ``idiot``.  Accents stay, since they tell words apart.
Where a listed phrase begins
earlier or reaches further than an entry, it is an exception and the entry
doesn't count.  The summed weight is set against the text's length, and a
logistic curve turns it into a score from 0 to 1.
"""

from __future__ import annotations

import json
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass, field
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.session import materialize
from weft.sources.tables import table_path

# Digits and signs that stand for letters, and Cyrillic and Greek letters that look like Latin ones.
SUBSTITUTES = dict(zip("013457@$", "oieastas"))
LOOKALIKES = dict(zip("авеіјкмнорѕстухαβεικνορτυχ", "abeijkmhopsctyxabeikvoptux"))

# Word beginnings of this many letters can be entries.
SHORTEST, LONGEST = 4, 12

# Phrases in which a word that is often an insult is none.
EXCEPTIONS = ("trash can", "trash bin", "clown fish", "idiot proof")


class _Fold(dict):
    """Character translation, worked out when a character is first met."""

    def __missing__(self, code: int) -> str:
        plain = unicodedata.normalize("NFKC", chr(code)).lower()
        folded = (SUBSTITUTES.get(c) or LOOKALIKES.get(c, c) for c in plain)
        self[code] = "".join(c if c.isalpha() or unicodedata.combining(c) else " " for c in folded)
        return self[code]


_fold = _Fold()


def folded_words(text: str | None) -> list[str]:
    """The words of a text in plain lower-case letters; signs that stand for no letter separate."""
    return unicodedata.normalize("NFC", text or "").translate(_fold).split()


def _spaced(words: Iterable[str]) -> str:
    """Words with a space of their own on either side, so that neighbouring entries don't overlap."""
    return "".join(f" {w} " for w in words)


@dataclass
class Lexicon:
    """Entries with their weights, exception phrases, and the curve from weight per length to score.

    An entry is the beginning of a word, or a whole word if a space ends it.
    """

    weights: dict[str, float] = field(default_factory=dict)
    exceptions: list[str] = field(default_factory=list)
    slope: float = 1.0
    offset: float = -1.0

    def matcher(self) -> ahocorasick.Automaton | None:
        """The automaton over all entries; every entry begins at the start of a word."""
        found = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            found.add_word(" " + entry, (entry, weight))
        for phrase in self.exceptions:
            found.add_word(_spaced(folded_words(phrase)), (phrase, 0.0))
        if not len(found):
            return None
        found.make_automaton()
        return found


def weight_for_length(text: str | None, matcher: ahocorasick.Automaton | None) -> float:
    """Summed weight of the entries in a text, over the square root of its length in hundreds of words (1 at least).

    An entry counts once, however often it stands there, so a repeated name or a stuck key can't make a text toxic.
    """
    words = folded_words(text)
    if matcher is None or not words:
        return 0.0
    total = sum(dict(found for _, found in matcher.iter_long(_spaced(words))).values())
    return total / max(1.0, len(words) / 100) ** 0.5


def _candidates(words: Iterable[str]) -> set[str]:
    """Word beginnings, and whole words with a space at the end."""
    words = set(words)
    return {w[:n] for w in words for n in range(SHORTEST, min(len(w), LONGEST) + 1)} | {w + " " for w in words if len(w) <= 2 * LONGEST}


def _most_telling(entries: dict[str, tuple[int, float]]) -> dict[str, float]:
    """Leave out beginnings that stand for a single longer entry, and then entries hardly stronger than a beginning of theirs."""
    single = {e[:n] for e, (texts, _) in entries.items() for n in range(SHORTEST, len(e)) if texts >= 0.9 * entries.get(e[:n], (np.inf,))[0]}
    weights: dict[str, float] = {}
    for entry in sorted(entries.keys() - single):
        held = max((weights[entry[:n]] for n in range(SHORTEST, len(entry)) if entry[:n] in weights), default=0.0)
        if entries[entry][1] > held + 1:
            weights[entry] = entries[entry][1]
    return weights


def _evidence(sample: DataFrame) -> DataFrame:
    """``entry, toxic, clean``: labelled texts of either kind that hold each candidate for an entry."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = Counter(), Counter()
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                seen[toxic].update(_candidates(folded_words(text)))
            entries = list(seen[0].keys() | seen[1].keys())
            yield pa.RecordBatch.from_pydict({"entry": pa.array(entries, pa.string()), "toxic": pa.array([seen[1][e] for e in entries], pa.int64()),
                                              "clean": pa.array([seen[0][e] for e in entries], pa.int64())})

    rows = sample.mapInArrow(count, "entry string, toxic long, clean long")
    return rows.groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _fit_curve(x: np.ndarray, y: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """``slope, offset`` of a logistic curve, by Newton's method with a light pull towards 0."""
    features, w = np.column_stack([x, np.ones(len(x))]), np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(features @ w, -30, 30)))
        slope = features.T @ (p - y) + 1e-2 * w
        w -= np.linalg.solve((features * (p * (1 - p))[:, None]).T @ features + 1e-2 * np.eye(2), slope)
    return float(w[0]), float(w[1])


def learn_lexicon(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text: str = "text", toxic: str = "toxic", most_texts: int = 20_000, least_evidence: float = 20,
                  least_weight: float = 2.5, most_entries: int = 20_000, exceptions: Iterable[str] = EXCEPTIONS) -> Lexicon:
    """Learn entries, weights and the score's curve from the documents that ``labels`` marks as toxic, 1, or clean, 0.

    ``most_texts`` bounds how many documents of each kind are used; which ones
    is decided by a hash of the id.  Only these few ids go to the documents, so
    no other text is moved.  Equal texts count once, rows with another label or
    without an id not at all; an id with both labels is toxic.  An entry's weight is the logarithm of how much more often toxic
    texts hold it than clean ones.  ``least_evidence`` is the likelihood ratio
    statistic it must reach, so that chance finds don't become entries.  Without texts of both kinds
    the lexicon is empty and every score is low.
    """
    known = labels.where(F.col(toxic).isin(0, 1) & F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(F.max(toxic).cast("int").alias("toxic"))
    some = lambda kind: known.where(F.col("toxic") == kind).orderBy(F.xxhash64("id"), "id").limit(most_texts)
    plain = docs.select(F.col(id_col).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    chosen = plain.join(F.broadcast(some(0).unionByName(some(1))), "id")  # at most 2 * most_texts ids
    sample = materialize(chosen.groupBy(F.xxhash64("text").alias("key"), "toxic").agg(F.first("text").alias("text")), "labelled-texts")
    n = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(n) < 2:
        return Lexicon(exceptions=list(exceptions))
    t, c, share = F.col("toxic"), F.col("clean"), n[1] / (n[0] + n[1])
    weight = F.log((t + 0.5) / (n[1] + 1)) - F.log((c + 0.5) / (n[0] + 1))
    part = lambda k, expected: F.when(k > 0, k * F.log(k / expected)).otherwise(0.0)
    evidence = 2 * (part(t, (t + c) * share) + part(c, (t + c) * (1 - share)))
    strong = _evidence(sample).where(t > 0).select("entry", "toxic", weight.alias("weight"), evidence.alias("evidence")).where(
        (F.col("weight") >= least_weight) & (F.col("evidence") >= least_evidence))
    best = strong.orderBy(F.desc("evidence"), "entry").limit(most_entries).collect()
    weights = _most_telling({r["entry"]: (r["toxic"], r["weight"]) for r in best})
    lexicon = Lexicon(weights, list(exceptions))
    known = sample.select("toxic", _measured(lexicon, "text").alias("x")).toPandas()  # two numbers for each text of the sample
    lexicon.slope, lexicon.offset = _fit_curve(known["x"].to_numpy(), known["toxic"].to_numpy())
    return lexicon


@lru_cache(maxsize=2)
def _matcher(definition: str) -> ahocorasick.Automaton | None:
    return Lexicon(**json.loads(definition)).matcher()


def _measured(lexicon: Lexicon, text: str) -> Column:
    definition = json.dumps(asdict(lexicon))

    @F.pandas_udf("double")
    def measure(texts: pd.Series) -> pd.Series:
        matcher = _matcher(definition)
        return texts.map(lambda t: weight_for_length(t, matcher)).astype("float64")

    return measure(F.coalesce(F.col(text), F.lit("")))


def with_toxicity(docs: DataFrame, lexicon: Lexicon, text: str = "text", name: str = "score") -> DataFrame:
    """Add each whole text's score from 0 (clean) to 1 (toxic); null and empty texts score as texts without any entry."""
    return docs.withColumn(name, 1 / (1 + F.exp(-(lexicon.slope * _measured(lexicon, text) + lexicon.offset))))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; labels of one document in five, by a hash of its id, are held out of the learning."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(table_path(data_dir, "labels")).select("doc_id", "toxic").where(~held_out)
    lexicon = learn_lexicon(docs, labels)
    return with_toxicity(docs, lexicon).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
