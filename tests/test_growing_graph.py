"""Graphs that grow, and the distances in them, against plain-Python versions."""

from __future__ import annotations

import collections
import datetime
import os
import random

import pytest

from weft.operators import distances, growing
from weft.operators.algorithms import connected_components
from weft.operators.growing import component_history, joined_components
from weft.plans import edge_list_jobs, member_algorithms, stream_jobs
from weft.sources.tables import SCHEMAS

EDGES = "src long, dst long"


def components(edges):
    """Every vertex's smallest reachable id, by relabelling edge after edge."""
    label = {v: v for e in edges for v in e}
    for a, b in edges:
        low, high = sorted((label[a], label[b]))
        label = {v: low if x == high else x for v, x in label.items()}
    return label


def hops(edges, start):
    near = collections.defaultdict(set)
    for a, b in edges:
        near[a].add(b)
        near[b].add(a)
    far, queue = {start: 0}, collections.deque([start])
    while queue:
        v = queue.popleft()
        for w in near[v] - far.keys():
            far[w] = far[v] + 1
            queue.append(w)
    return far


def diameter(edges, share=0.9):
    lengths = sorted(d for v in {v for e in edges for v in e} for d in hops(edges, v).values() if d)
    return next((d for i, d in enumerate(lengths, 1) if i >= share * len(lengths)), 0)


def test_only_changed_labels_come_back(spark):
    known = spark.createDataFrame([(1, 1), (2, 1), (5, 5), (6, 5), (8, 8)], "id long, component long")
    new = spark.createDataFrame([(6, 2), (2, 6), (9, 9), (7, 8), (1, 2)], EDGES)
    assert dict(map(tuple, joined_components(known, new).collect())) == {5: 1, 6: 1, 9: 9, 7: 7, 8: 7}
    assert joined_components(known, spark.createDataFrame([], EDGES)).count() == 0


def test_history_equals_a_fresh_start_in_every_period(spark):
    rng = random.Random(5)
    dated = [(rng.randrange(4) * 2, rng.randrange(60), rng.randrange(60)) for _ in range(70)]
    want = []
    for period in sorted({p for p, _, _ in dated}):
        sizes = collections.Counter(components([(a, b) for p, a, b in dated if p <= period]).values())
        want.append((period, sum(sizes.values()), len(sizes), max(sizes.values())))
    got = component_history(spark.createDataFrame(dated, "week int, src long, dst long"), "week")
    assert sorted(map(tuple, got.collect())) == want


def test_months_follow_utc_and_count_a_link_once(spark, scratch):
    at = lambda *when: datetime.datetime(*when, tzinfo=datetime.timezone.utc)
    links = [(1, 1, 2, 1, "friend", at(2026, 1, 31, 23, 59)), (1, 1, 2, 1, "friend", at(2026, 1, 31, 23, 59)),
             (2, 3, 3, 1, "friend", at(2026, 1, 5)), (3, 3, 2, 1, "friend", at(2026, 3, 1))]
    spark.createDataFrame(links, SCHEMAS["member_links"]).write.parquet(f"{scratch}/member_links.parquet")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        got = sorted(map(tuple, member_algorithms.member_graph_history_job(spark, scratch).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == [(datetime.date(2026, 1, 1), 2, 2, 3, 2, 2), (datetime.date(2026, 3, 1), 1, 3, 3, 1, 3)]


def test_streamed_components_are_right_after_every_run(spark, scratch):
    rng = random.Random(11)
    data, places = f"{scratch}/data", (f"{scratch}/table", f"{scratch}/checkpoint")
    links = []
    for run in range(3):
        for _ in range(2):  # two batches a run; every link is delivered again in some later file
            new = [(rng.randrange(200), rng.randrange(80), rng.randrange(80)) for _ in range(14)] + links[:3]
            links += new
            rows = [(i, a, b, 1, "friend", datetime.datetime(2026, 1, 1)) for i, a, b in new]
            spark.createDataFrame(rows, SCHEMAS["member_links"]).coalesce(1).write.mode("append").parquet(f"{data}/member_links.parquet")
        got = stream_jobs.streaming_member_components(spark, data, *places, max_files_per_trigger=1)
        assert sorted(map(tuple, got.collect())) == sorted(components([(a, b) for _, a, b in links]).items())


@pytest.mark.parametrize("edges", [
    [(i, i + 1) for i in range(30)] + [(50, 51), (51, 50), (52, 52)],
    [(0, i) for i in range(1, 80)],
    [(random.Random(i).randrange(90), i) for i in range(90)],
    [(4, 4)],
])
def test_effective_diameter_of_small_graphs_is_exact(spark, edges):
    frame = spark.createDataFrame(edges, EDGES)
    found = connected_components(frame.selectExpr("explode(array(src, dst)) as id").distinct(), frame)
    assert distances.effective_diameter(found, frame, words=2) == diameter(edges)


def test_statistics_of_a_small_graph(spark, scratch):
    lines = ["# made up for the test", "1 2", "2\t3", "3 1", "3 1", "3 4", "4 4", "", "8 9", "x y"]
    spark.createDataFrame([(i, "f", line) for i, line in enumerate(lines)], SCHEMAS["edge_lines"]).write.parquet(f"{scratch}/edge_lines.parquet")
    row = edge_list_jobs.edge_list_statistics_job(spark, scratch).first().asDict()
    assert row.pop("clustering") == pytest.approx((1 + 1 + 1 / 3) / 6)
    assert row == {"vertices": 6, "edges": 7, "weak_vertices": 4, "weak_edges": 6, "strong_vertices": 3, "strong_edges": 4,
                   "triangles": 1, "effective_diameter": 2}


def test_statistics_without_edges(spark, scratch):
    spark.createDataFrame([(1, "f", "# nothing")], SCHEMAS["edge_lines"]).write.parquet(os.path.join(scratch, "edge_lines.parquet"))
    assert set(edge_list_jobs.edge_list_statistics_job(spark, scratch).first()) == {0}


def test_no_labels_are_broadcast_when_edges_arrive(spark, monkeypatch):
    plans, written = [], growing.materialize

    def seen(df, *args, **kwargs):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return written(df, *args, **kwargs)

    monkeypatch.setattr(growing, "materialize", seen)
    known = spark.createDataFrame([(1, 1), (2, 1), (5, 5), (6, 5)], "id long, component long")
    changed = joined_components(known, spark.createDataFrame([(2, 6), (7, 8)], EDGES))
    assert {r["id"]: r["component"] for r in changed.collect()} == {5: 1, 6: 1, 7: 7, 8: 7}
    assert plans and not any("BroadcastHashJoin" in p for p in plans)
