"""Vector codes against a search of all codebook entries."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from weft.llm.vector_codes import embedding_codes, encode_vectors, fit_codebooks, nearest_entries, with_label_error


def expected(rows, parts=4, entries=256, rounds=4):
    rows = sorted((i, [math.floor(1024 * x) for x in v], label) for i, v, label in rows
                  if v and all(x is not None and math.isfinite(x) for x in v))
    x = np.array([v for _, v, _ in rows]).reshape(len(rows), parts, -1)
    books = x[:entries].transpose(1, 0, 2).copy()
    distances = lambda: [((x[:, p, None] - books[p][None]) ** 2).sum(2) for p in range(parts)]
    for _ in range(rounds):
        for p, near in enumerate([d.argmin(1) for d in distances()]):
            for e in set(near.tolist()):
                books[p, e] = x[near == e, p].sum(0) // (near == e).sum()
    found = distances()
    codes = np.stack([d.argmin(1) for d in found], 1).astype(np.uint8)
    errors = sum(d.min(1) for d in found).tolist()
    total: dict = {}
    for (_, _, label), error in zip(rows, errors):
        total[label] = total.get(label, 0) + error
    digest = hashlib.sha256(",".join(str(n) for n in books.ravel()).encode()).hexdigest()
    return {(i, c.tobytes().hex(), e, total[label], digest) for (i, _, label), c, e in zip(rows, codes, errors)}


def test_nearest_entry_is_the_first_of_the_nearest():
    rng = np.random.default_rng(3)
    for spread, k, d in ((3, 40, 2), (400, 256, 16), (1, 7, 1), (50, 1, 4)):
        parts, book = rng.integers(-spread, spread + 1, (3000, d)), rng.integers(-spread, spread + 1, (k, d))
        every = ((parts[:, None] - book[None]) ** 2).sum(2)
        entry, distance = nearest_entries(parts, book)
        assert (entry == every.argmin(1)).all() and (distance == every.min(1)).all()


def test_job_equals_a_search_of_all_entries(spark, sf0001, tmp_path):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf0001}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    odd = rows[0][1]
    # Made-up odd rows: no vector, no label, a null, infinite or missing number, and repeated vectors.
    rows += [(10**6, None, 1), (10**6 + 1, [None, *odd[1:]], 1), (10**6 + 2, [float("nan"), *odd[1:]], None),
             (10**6 + 3, [*odd[1:], float("-inf")], 2), (10**6 + 4, odd, None), (10**6 + 5, odd, None), (-5, [0.0] * len(odd), 3)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(5).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert {tuple(r) for r in embedding_codes(spark, str(tmp_path)).collect()} == expected(rows)


def test_empty_tables_short_vectors_and_clashing_names(spark, tmp_path):
    schema = "vec_id long, embedding array<float>, label int"
    empty = spark.createDataFrame([], schema)
    assert fit_codebooks(empty) is None
    empty.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert embedding_codes(spark, str(tmp_path)).count() == 0
    rows = spark.createDataFrame([(1, [0.5, 1.0], "a", 7), (2, [0.5, 1.0], "b", 8), (3, [1.0], "c", 9), (4, [], "d", 9), (None, [2.0, 2.0], "e", 9)],
                                 "vec_id long, embedding array<float>, code string, _label int")
    books = fit_codebooks(rows, parts=2, entries=2)
    coded = with_label_error(encode_vectors(rows, books), "_label")
    # Both entries start equal, so the first one takes all parts, and its mean then leaves the small ones to the second.
    assert sorted((r["vec_id"] or 0, r["code"], r["error"], r["_label"], r["label_error"]) for r in coded.collect()) == [
        (0, "0000", 0, 9, 0), (1, "0101", 0, 7, 0), (2, "0101", 0, 8, 0)]
    with pytest.raises(ValueError, match="equal parts"):
        fit_codebooks(rows, parts=3)
