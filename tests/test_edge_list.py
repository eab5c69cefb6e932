"""Edge-list jobs against SQL and plain-Python models, and the log-normal generator."""

from __future__ import annotations

import collections
import math
import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck
from weft.plans import edge_list_jobs as ej
from weft.sources import generators

CASES = [
    (ej.edge_list_graph_counts, ej.EDGE_LIST_GRAPH_COUNTS_SQL),
    (ej.edge_list_triangles_job, ej.EDGE_LIST_TRIANGLES_SQL),
    (ej.edge_list_edges, ej.EDGES_SQL),
    (ej.edge_list_canonical_edges, ej.EDGE_LIST_CANONICAL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, folder):
    data_dir = os.path.join(data_root, folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def _edges(spark, data_dir):
    return [(r.src, r.dst) for r in ej.edge_list_edges(spark, data_dir).collect()]


def _py_pagerank(edges, tol=0.001, reset=0.15):
    out = collections.defaultdict(list)
    ids = set()
    for a, b in edges:
        out[a].append(b)
        ids.update((a, b))
    rank = {i: reset for i in ids}
    delta = dict(rank)
    senders = set(ids)
    while True:
        msgs = collections.defaultdict(float)
        sent = False
        for v in senders:
            if delta[v] > tol and out[v]:
                sent = True
                for d in out[v]:
                    msgs[d] += delta[v] / len(out[v])
        if not sent:
            return rank
        for v, s in msgs.items():
            delta[v] = (1 - reset) * s
            rank[v] += delta[v]
        senders = set(msgs)


def _py_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in list(parent)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pagerank_matches_python_model(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    want = _py_pagerank(_edges(spark, data_dir))
    got = {r.id: r.rank for r in ej.edge_list_pagerank(spark, data_dir).collect()}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k], rel=1e-9, abs=1e-12) for k in want)
    total = ej.edge_list_rank_total(spark, data_dir).first().total_rank
    assert total == pytest.approx(sum(want.values())) and total <= len(want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_components_match_union_find(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    want = _py_components(_edges(spark, data_dir))
    got = {r.id: r.component for r in ej.edge_list_components(spark, data_dir).collect()}
    assert got == want
    sizes = {r.component: r.size for r in ej.edge_list_component_sizes(spark, data_dir).collect()}
    assert sizes == dict(collections.Counter(want.values()))
    labels = sorted(r.component for r in ej.edge_list_components_job(spark, data_dir).collect())
    assert labels == sorted(set(want.values()))


def test_jobs_write_their_files(spark, sf0001, scratch):
    ranks_dir, labels_dir, sample_dir = (os.path.join(scratch, n) for n in ("ranks", "labels", "sample"))
    ranks = ej.edge_list_pagerank_job(spark, sf0001, ranks_dir)
    written = spark.read.text(ranks_dir).select(F.split("value", "\t").alias("f"))
    assert written.count() == ranks.count()
    labels = ej.edge_list_components_job(spark, sf0001, labels_dir)
    assert sorted(int(r.value) for r in spark.read.text(labels_dir).collect()) == sorted(
        r.component for r in labels.collect())
    kept = ej.edge_list_sample_job(spark, sf0001, sample_dir, seed=7)
    files = [f for f in os.listdir(sample_dir) if f.startswith("part-")]
    assert len(files) == 1
    with open(os.path.join(sample_dir, files[0]), encoding="utf-8") as fh:
        assert len(fh.read().split("\n")) - 1 == kept.count()


def test_sample_is_a_tenth_of_distinct_lines(spark, sf001):
    n = spark.read.parquet(os.path.join(sf001, "edge_lines.parquet")).count()
    kept = ej.edge_list_sample_job(spark, sf001)
    k = kept.count()
    assert abs(k - 0.1 * n) <= 5 * math.sqrt(0.09 * n)
    assert kept.select("line_id").distinct().count() == k


def test_lognormal_generator_properties(spark):
    n = 2000
    g = generators.lognormal_graph(spark, n, seed=5)
    degrees = {r.id: r.degree for r in g.vertices.collect()}
    assert sorted(degrees) == list(range(n))
    assert all(0 <= d < n for d in degrees.values())
    out = collections.Counter(r.src for r in g.edges.collect())
    assert all(out.get(v, 0) == d for v, d in degrees.items())
    assert g.edges.where((F.col("dst") < 0) | (F.col("dst") >= n) | (F.col("attr") != 1)).isEmpty()
    # Median of floor(exp(4 + 1.3 z)) truncated below 2000: about e^4 = 54.6.
    med = sorted(degrees.values())[n // 2]
    assert 45 <= med <= 60
    again = generators.lognormal_graph(spark, n, seed=5).vertices
    assert {r.id: r.degree for r in again.collect()} == degrees


def test_lognormal_redraws_degrees_at_or_above_n(spark):
    # With n = 10 most draws are rejected; every vertex still gets a degree.
    degrees = [r.degree for r in generators.lognormal_out_degrees(spark, 10, seed=3).collect()]
    assert len(degrees) == 10 and all(0 <= d < 10 for d in degrees)


def test_generated_graph_shortest_paths_are_hop_counts(spark, sf0001):
    d = {r.id: r.distance for r in ej.lognormal_graph_sssp_job(spark, sf0001).collect()}
    g = generators.lognormal_graph(spark, ej.lognormal_size(spark, sf0001))
    adj = collections.defaultdict(set)
    for r in g.edges.collect():
        adj[r.src].add(r.dst)
    want, frontier, hop = {ej.SSSP_SOURCE: 0.0}, [ej.SSSP_SOURCE], 0
    while frontier:
        hop += 1
        nxt = [y for x in frontier for y in adj[x] if y not in want]
        for y in nxt:
            want.setdefault(y, float(hop))
        frontier = list(set(nxt))
    assert d == {v: want.get(v, float("inf")) for v in d}


def test_canonical_edges_point_upwards_and_keep_repeats(spark, sf0001):
    plain = ej.edge_list_edges(spark, sf0001)
    canon = ej.edge_list_edges(spark, sf0001, canonical=True)
    assert canon.count() == plain.count()
    assert canon.where(F.col("src") > F.col("dst")).isEmpty()
    want = sorted((r.line_id, min(r.src, r.dst), max(r.src, r.dst)) for r in plain.collect())
    assert sorted(tuple(r) for r in canon.collect()) == want


def test_lognormal_degree_histogram_covers_every_vertex(spark, sf0001):
    hist = {r.degree: r.vertices for r in ej.lognormal_degree_histogram(spark, sf0001).collect()}
    n = ej.lognormal_size(spark, sf0001)
    assert sum(hist.values()) == n and all(0 <= d < n for d in hist)
    degrees = generators.lognormal_out_degrees(spark, n).collect()
    assert hist == dict(collections.Counter(r.degree for r in degrees))


def test_a_loop_s_graph_is_read_from_its_written_ends(spark, sf0001):
    g, plain = ej.written_edge_list_graph(spark, sf0001), ej.edge_list_graph(spark, sf0001)
    for written, parsed in ((g.vertices, plain.vertices), (g.edges, plain.edges.select("src", "dst"))):
        assert not any("edge_lines" in f for f in written.inputFiles())
        assert sorted(written.collect()) == sorted(parsed.collect())
