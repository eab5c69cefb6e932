"""Sorts, joins and secondary sorts against their SQL statements and small cases."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from weft.operators import ordering
from weft.plans import pair_jobs as pj


def test_orders(spark):
    df = spark.createDataFrame([("9",), ("10",), ("2",)], "key string")
    desc = ordering.with_position(df, [F.desc("key")]).orderBy("position").collect()
    assert [r.key for r in desc] == ["9", "2", "10"]
    ints = spark.createDataFrame([(9,), (10,), (2,)], "key int")
    desc = ordering.with_position(ints, [F.desc("key")]).orderBy("position").collect()
    assert [r.key for r in desc] == [10, 9, 2]
    lf = ordering.with_position(df, ordering.length_first_order("key")).orderBy("position").collect()
    assert [r.key for r in lf] == ["2", "9", "10"]
    keys = spark.createDataFrame([("k10000",), ("k9999",), ("k12 ",), ("k12",), ("K12",)], "key string")
    lf = ordering.with_position(keys, ordering.length_first_order("key")).orderBy("position").collect()
    assert [r.key for r in lf] == ["K12", "k12", "k12 ", "k9999", "k10000"]


def test_positions_are_gap_free_across_partitions(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"))
    out = ordering.with_position(df, [F.asc("k")], partitions=7).collect()
    assert sorted((r.position, r.k) for r in out) == [(i + 1, i) for i in range(5000)]


def test_grouped_output(spark, sf001, scratch):
    out = os.path.join(scratch, "groups")
    pj.secondary_sort_text_job(spark, sf001, out, os.path.join(scratch, "q"))
    expected = pj.secondary_sort_text_job(spark, sf001)
    seen = {}
    for f in sorted(os.listdir(out)):
        if not f.startswith("part-"):
            continue
        with open(os.path.join(out, f), encoding="utf-8") as fh:
            lines = fh.read().split("\n")
        current = None
        for line in lines:
            if line == "-" * 48:
                current = None
                continue
            if not line:
                continue
            first, second = line.split("\t", 1)
            assert current in (None, first)
            current = first
            assert (int(first)) not in seen or seen[int(first)][0] == f
            seen.setdefault(int(first), (f, []))[1].append(second)
    want = {}
    for r in expected.orderBy("first", "position").collect():
        want.setdefault(r.first, []).append(r.second)
    assert {k: v[1] for k, v in seen.items()} == want
