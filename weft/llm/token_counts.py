"""Count the tokens of whole texts without producing token ids.

A byte-pair tokenizer starts a word as single symbols and merges neighbours,
the pair of lowest rank first.  Each merge makes one symbol out of two, so the
count is the number of symbols minus the number of merges.  The symbols form a
linked list and the possible merges a heap, which gives a word of any length
its count in little more than linear time.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.llm.tokenizing import MEMORY_BYTES, read_tokenizer
from weft.sources.tables import table_path


class TokenCounter:
    """Counts as the ``tokenizers`` library does for a byte-pair tokenizer that drops white space.

    The library normalises a text and splits it into words; the merging is done
    here.  Counts of words seen before are remembered, until that memory takes
    about ``most_bytes``; then it is emptied.
    """

    def __init__(self, definition: str, most_bytes: int = MEMORY_BYTES):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_str(definition)
        model = json.loads(definition)["model"]
        if model["type"] != "BPE" or self._pieces(" a \n\tb ") != self._pieces("a") + self._pieces("b"):
            raise ValueError("the tokenizer must be a byte-pair model that drops white space")
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self._rank = {(a, b): rank for rank, (a, b) in enumerate(pairs)}
        self._symbols = model["vocab"].keys()
        self._suffix = model.get("end_of_word_suffix") or ""
        special = sorted((t.content for t in self._tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self._special = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        self._known: dict[bytes, int] = {}
        self._left: dict[str, int] = {}
        self._most, self._taken = most_bytes, 0

    def _pieces(self, text: str) -> list[str]:
        normal = self._tokenizer.normalizer.normalize_str(text) if self._tokenizer.normalizer else text
        return [p for p, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(normal)]

    def merged(self, word: str) -> int:
        """Number of symbols left of one word when no more pairs can merge."""
        left = self._left.get(word)
        if left is None:
            left = self._left[word] = self._merge(word)
            self._taken += 120 + 2 * len(word)
        return left

    def _merge(self, word: str) -> int:
        symbols = [c for c in [*word[:-1], word[-1] + self._suffix] if c in self._symbols]
        n, rank = len(symbols), self._rank
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        heap = [(rank[p], i, *p) for i, p in enumerate(zip(symbols, symbols[1:])) if p in rank]
        heapify(heap)
        left = n
        while heap:
            _, i, a, b = heappop(heap)
            j = after[i]
            if symbols[i] != a or j >= n or symbols[j] != b:
                continue  # one of the two has merged with another symbol meanwhile
            symbols[i], symbols[j] = a + b, ""
            k = after[i] = after[j]
            left -= 1
            if k < n:
                before[k] = i
                if (p := (symbols[i], symbols[k])) in rank:
                    heappush(heap, (rank[p], i, *p))
            if (h := before[i]) >= 0 and (p := (symbols[h], symbols[i])) in rank:
                heappush(heap, (rank[p], h, *p))
        return left

    def _word(self, word: str) -> int:
        parts = self._special.split(word) if self._special else [word]
        return sum(map(self.merged, (p for part in parts[::2] if part for p in self._pieces(part)))) + len(parts) // 2

    def __call__(self, text: str | None) -> int:
        """Tokens of a whole text; a null text has none.  A special token's string counts as one."""
        known, total = self._known, 0
        for w in (text or "").encode().split():
            n = known.get(w)
            if n is None:
                if self._taken >= self._most:
                    known.clear()
                    self._left.clear()
                    self._taken = 0
                self._taken += 120 + len(w)
                n = known[w] = self._word(w.decode())
            total += n
        return total


@lru_cache(maxsize=2)
def _counter(definition: str) -> TokenCounter:
    return TokenCounter(definition)


def with_token_count(docs: DataFrame, tokenizer: str | None = None, text: str = "text", name: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of each whole text; a null or empty text has none."""
    definition = read_tokenizer(tokenizer)

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return texts.map(_counter(definition)).astype("int64")

    return docs.withColumn(name, count(F.coalesce(F.col(text), F.lit(""))))


def document_token_counts(spark: SparkSession, data_dir: str, limit: int = 2048) -> DataFrame:
    """One row per document: its bytes and tokens, and whether it exceeds a context of ``limit`` tokens."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return with_token_count(docs).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"))
