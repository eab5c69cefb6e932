"""Small invented corpora that the tests of the corpus operators build."""

from __future__ import annotations

import random

# Invented texts with odd shapes: nothing, blanks only, one word, every kind of white space, characters
# beyond ASCII and beyond 16 bits, markup symbols, a word of thousands of letters.
ODD = [None, "", "   \n\t ", "one", "a\x0bb\x0cc\rd\te  f\n\ng", "É é ß 中文字 𝔘𝔫𝔦  no break  sep \x85",
       "# * $ % & | < >", "x" * 5000, "Aa aA AA aa " * 40, "İstanbul ΣΑΣ ς's don't WE'LL <|endoftext|> 12 3.4"]


def sentence(rng: random.Random, n: int, vocabulary: int = 400) -> str:
    words = [f"w{rng.randrange(vocabulary)}" for _ in range(n)]
    return "".join(w + ("\n" if rng.random() < 0.05 else " ") for w in words).strip()


def corpus(seed: int = 1, n: int = 60) -> list[tuple[int, str | None]]:
    """Invented documents with exact copies, near copies, shared passages and the odd texts, in no order."""
    rng = random.Random(seed)
    passages = [sentence(rng, 70, 10**6) for _ in range(3)]
    texts: list[str | None] = list(ODD)
    while len(texts) < n:
        kind = rng.randrange(6)
        base = rng.choice([t for t in texts if t and len(t.split()) > 30] or [sentence(rng, 90, 10**6)])
        if kind == 0:
            texts.append(base)
        elif kind == 1:
            words = base.split()
            for _ in range(1 + len(words) // 120):
                words[rng.randrange(len(words))] = f"edit{rng.random()}"
            texts.append(" ".join(words))
        elif kind == 2:
            texts.append(f"{sentence(rng, rng.randrange(40), 10**6)} {rng.choice(passages)} {sentence(rng, 30, 10**6)}")
        else:
            texts.append(sentence(rng, rng.randrange(1, 300), 10**6 if kind < 5 else 30))
    ids = rng.sample(range(10 * n), n)
    return list(zip(ids, texts))


def frame(spark, rows, partitions: int = 5):
    """The rows as ``doc_id, text`` plus columns whose names the operators also use."""
    df = spark.createDataFrame([(i, t, "en", (i or 0) % 3, "x") for i, t in rows],
                               "doc_id long, text string, lang string, q int, key string")
    return df.repartition(partitions) if rows else df
