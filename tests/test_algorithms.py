"""Iterative graph algorithms on small graphs with known answers, and plain-Python models."""

from __future__ import annotations

import collections
import heapq
import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck
from weft.operators import algorithms as A
from weft.plans import member_algorithms as ma
from weft.plans.member_graph import member_graph


def graph(spark, n_or_ids, pairs, weights=None):
    ids = n_or_ids if isinstance(n_or_ids, list) else list(range(1, n_or_ids + 1))
    v = spark.createDataFrame([(i,) for i in ids], "id long")
    if weights is None:
        e = spark.createDataFrame(pairs, "src long, dst long")
    else:
        e = spark.createDataFrame([(a, b, w) for (a, b), w in zip(pairs, weights)], "src long, dst long, weight int")
    return v, e


PR_EDGES = [(1, 2), (1, 3), (1, 4), (2, 1), (2, 4), (3, 1), (4, 2), (4, 3)]


def as_map(df, key="id", val=None):
    rows = df.collect()
    val = val or [c for c in df.columns if c != key][0]
    return {r[key]: r[val] for r in rows}


def test_pagerank_four_vertices(spark):
    v, e = graph(spark, 4, PR_EDGES)
    r = as_map(A.pagerank(v, e, tol=0.149))
    assert r[1] == pytest.approx(0.34125) and all(r[i] == pytest.approx(0.3104375) for i in (2, 3, 4))
    r = as_map(A.pagerank(v, e, tol=1e-6))
    assert r[1] == pytest.approx(1.298246, abs=1e-4) and r[2] == pytest.approx(0.900585, abs=1e-4)


def test_personalized_pagerank(spark):
    v, e = graph(spark, 4, PR_EDGES)
    r = as_map(A.personalized_pagerank(v, e, 1, tol=0.149))
    assert r[1] == pytest.approx(0.15) and r[2] == pytest.approx(0.0425)
    r = as_map(A.personalized_pagerank(v, e, 1, tol=0.01))
    assert r[1] == pytest.approx(0.2041875) and r[3] == pytest.approx(0.015353125)
    r = as_map(A.personalized_pagerank(v, e, 1, tol=1e-6, accumulate=True))
    assert r[1] == pytest.approx(0.403509, abs=1e-4) and r[4] == pytest.approx(0.198830, abs=1e-4)


def test_shortest_paths_people(spark):
    pairs = [(2, 1), (2, 4), (3, 2), (3, 6), (4, 1), (5, 2), (5, 3), (5, 6)]
    v, e = graph(spark, 6, pairs, [7, 2, 4, 3, 1, 2, 8, 3])
    d = as_map(A.shortest_paths(v, e, 3))
    assert d == {1: 7.0, 2: 4.0, 3: 0.0, 4: 6.0, 5: float("inf"), 6: 3.0}


CC_EDGES = [(1, 2), (2, 3), (2, 4), (3, 5), (3, 6), (4, 1), (5, 6), (6, 3)]


def test_components(spark):
    v, e = graph(spark, 7, CC_EDGES)
    assert as_map(A.connected_components(v, e)) == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 6: 1, 7: 7}
    assert as_map(A.strongly_connected_components(v, e)) == {1: 1, 2: 1, 3: 3, 4: 1, 5: 3, 6: 3, 7: 7}


def chain(spark, n):
    # Ids shuffled along the chain so the smallest id sits away from either end.
    order = [(i * 37) % n + 1 for i in range(n)]
    return graph(spark, n, list(zip(order, order[1:])))


def test_components_on_a_long_chain(spark):
    v, e = chain(spark, 200)
    assert set(as_map(A.connected_components(v, e)).values()) == {1}


def test_strong_components_on_a_chain(spark):
    v, e = chain(spark, 200)
    scc = as_map(A.strongly_connected_components(v, e))
    assert scc == {i: i for i in range(1, 201)}


def test_triangles(spark):
    pairs = [(1, 2), (2, 3), (2, 4), (3, 5), (6, 3), (4, 1), (5, 6), (1, 1)]
    v, e = graph(spark, 6, pairs)
    assert as_map(A.triangle_counts(v, e)) == {i: 1 for i in range(1, 7)}
    assert A.triangle_total(e).first().triangles == 2


def _random_graph(seed, n, m):
    import random
    rnd = random.Random(seed)
    return [(rnd.randint(1, n), rnd.randint(1, n)) for _ in range(m)]


def _py_scc(n, pairs):
    out = collections.defaultdict(set)
    for a, b in pairs:
        out[a].add(b)

    def reach(s):
        seen, st = {s}, [s]
        while st:
            x = st.pop()
            for y in out[x]:
                if y not in seen:
                    seen.add(y)
                    st.append(y)
        return seen
    r = {i: reach(i) for i in range(1, n + 1)}
    return {i: min(j for j in r[i] if i in r[j]) for i in range(1, n + 1)}


@pytest.mark.parametrize("seed", [1, 2])
def test_random_graphs_match_python_models(spark, seed):
    n, pairs = 40, _random_graph(seed, 40, 70)
    weights = [(a * 7 + b * 3) % 9 for a, b in pairs]
    v, e = graph(spark, n, pairs, weights)
    assert as_map(A.strongly_connected_components(v, e)) == _py_scc(n, pairs)
    # Weak components: label = min id of the undirected component.
    und = collections.defaultdict(set)
    for a, b in pairs:
        und[a].add(b)
        und[b].add(a)
    comp = {}
    for s in range(1, n + 1):
        if s in comp:
            continue
        st, seen = [s], {s}
        while st:
            x = st.pop()
            for y in und[x]:
                if y not in seen:
                    seen.add(y)
                    st.append(y)
        for x in seen:
            comp[x] = min(seen)
    assert as_map(A.connected_components(v, e)) == comp
    # Dijkstra from vertex 1.
    adj = collections.defaultdict(list)
    for (a, b), w in zip(pairs, weights):
        adj[a].append((b, w))
    dist, heap = {1: 0.0}, [(0.0, 1)]
    while heap:
        d, x = heapq.heappop(heap)
        if d > dist[x]:
            continue
        for y, w in adj[x]:
            if d + w < dist.get(y, float("inf")):
                dist[y] = d + w
                heapq.heappush(heap, (d + w, y))
    got = as_map(A.shortest_paths(v, e, 1))
    assert got == {i: dist.get(i, float("inf")) for i in range(1, n + 1)}
    # Triangles through each vertex of the simple undirected graph.
    simple = {(min(a, b), max(a, b)) for a, b in pairs if a != b}
    nb = collections.defaultdict(set)
    for a, b in simple:
        nb[a].add(b)
        nb[b].add(a)
    tri = {i: sum(1 for x in nb[i] for y in nb[i] if x < y and y in nb[x]) for i in range(1, n + 1)}
    assert as_map(A.triangle_counts(v, e)) == tri


SQL_CASES = [
    (ma.member_connected_components, ma.CONNECTED_COMPONENTS_SQL),
    (ma.member_component_sizes, ma.COMPONENT_SIZES_SQL),
    (ma.components_masked_to_known, ma.COMPONENTS_MASKED_SQL),
    (ma.member_strong_components, ma.STRONG_COMPONENTS_SQL),
    (ma.strong_components_per_weak, ma.STRONG_PER_WEAK_SQL),
    (ma.max_reachable_score, ma.MAX_REACHABLE_SQL),
    (ma.member_triangle_counts, ma.TRIANGLE_COUNTS_SQL),
    (ma.clustering_coefficient, ma.CLUSTERING_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_member_algorithms_match_sql(spark, data_root, job, sql, folder):
    data_dir = os.path.join(data_root, folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_member_pagerank_matches_python_model(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    g = member_graph(spark, data_dir)
    ids = [r.id for r in g.vertices.select("id").collect()]
    pairs = [(r.src, r.dst) for r in g.edges.select("src", "dst").collect()]
    out = collections.defaultdict(list)
    for a, b in pairs:
        out[a].append(b)
    rank, delta, senders = {i: 0.15 for i in ids}, {i: 0.15 for i in ids}, set(ids)
    while True:
        msgs = collections.defaultdict(float)
        for v in senders:
            if delta[v] > 0.001:
                for d in out[v]:
                    msgs[d] += delta[v] / len(out[v])
        if not msgs:
            break
        for v, s in msgs.items():
            delta[v] = 0.85 * s
            rank[v] += delta[v]
        senders = set(msgs)
    got = {r.id: r.rank for r in ma.member_pagerank(spark, data_dir).collect()}
    assert got.keys() == rank.keys()
    assert all(got[k] == pytest.approx(rank[k], rel=1e-9) for k in rank)


def _member_edges(spark, data_dir, weighted=False):
    g = member_graph(spark, data_dir)
    ids = [r.id for r in g.vertices.select("id").collect()]
    cols = ["src", "dst", "weight"] if weighted else ["src", "dst"]
    return ids, [tuple(r) for r in g.edges.select(*cols).collect()]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_member_personalized_pagerank_matches_python_model(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    ids, pairs = _member_edges(spark, data_dir)
    out = collections.defaultdict(list)
    for a, b in pairs:
        out[a].append(b)
    src = ma.PERSONALIZED_SOURCE
    rank, delta, senders = {src: 0.15}, {src: 0.15}, {src}
    while True:
        msgs = collections.defaultdict(float)
        for v in senders:
            if delta[v] > 0.001:
                for d in out[v]:
                    msgs[d] += delta[v] / len(out[v])
        if not msgs:
            break
        for v, s in msgs.items():
            new = 0.85 * s
            old = rank.get(v, 0.0)
            rank[v], delta[v] = (old + new, new) if v == src else (new, new - old)
        senders = set(msgs)
    got = {r.id: r.rank for r in ma.member_personalized_pagerank(spark, data_dir).collect()}
    assert got.keys() == set(ids)
    assert all(got[k] == pytest.approx(rank.get(k, 0.0), rel=1e-9, abs=1e-12) for k in ids)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_member_shortest_paths_match_dijkstra(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    ids, edges = _member_edges(spark, data_dir, weighted=True)
    out_deg = collections.Counter(a for a, _, _ in edges)
    source = min(out_deg, key=lambda v: (-out_deg[v], v))
    adj = collections.defaultdict(list)
    for a, b, w in edges:
        if w is not None:
            adj[a].append((b, float(w)))
    dist, heap = {source: 0.0}, [(0.0, source)]
    while heap:
        d, x = heapq.heappop(heap)
        if d > dist[x]:
            continue
        for y, w in adj[x]:
            if d + w < dist.get(y, float("inf")):
                dist[y] = d + w
                heapq.heappush(heap, (d + w, y))
    got = {r.id: r.distance for r in ma.member_shortest_paths(spark, data_dir).collect()}
    assert got == {i: dist.get(i, float("inf")) for i in ids}


def _propagated_distances(v, e, source, weight=None):
    inf = F.lit(float("inf"))
    start = v.select("id", F.when(F.col("id") == source, 0.0).otherwise(inf).alias("d"))
    step = F.col(weight) if weight else F.lit(1.0)
    out = A.propagate(start, e, "d", inf, update=lambda a, m: F.least(a, m), merge=F.min,
                      to_dst=lambda sv, dv: F.when(sv + step < dv, sv + step))
    return as_map(out, val="value")


def test_propagate_gives_shortest_paths(spark):
    pairs = [(2, 1), (2, 4), (3, 2), (3, 6), (4, 1), (5, 2), (5, 3), (5, 6)]
    v, e = graph(spark, 6, pairs, [7, 2, 4, 3, 1, 2, 8, 3])
    assert _propagated_distances(v, e, 3, "weight") == {1: 7.0, 2: 4.0, 3: 0.0, 4: 6.0, 5: float("inf"),
                                                        6: 3.0}


def test_propagate_min_labels_both_ways_are_components(spark):
    v, e = graph(spark, 7, CC_EDGES)
    out = A.propagate(v.select("id", F.col("id").alias("c")), e, "c", F.lit(None).cast("long"),
                      update=lambda a, m: F.least(a, F.coalesce(m, a)), merge=F.min,
                      to_dst=lambda s, d: F.when(s < d, s), to_src=lambda s, d: F.when(d < s, d))
    assert as_map(out, val="value") == as_map(A.connected_components(v, e))


def test_propagate_checks_its_arguments(spark):
    v, e = graph(spark, 3, [(1, 2)])
    with pytest.raises(ValueError):
        A.propagate(v.select("id", F.lit(0).alias("x")), e, "x", F.lit(0), lambda a, m: a, F.min,
                    to_dst=lambda s, d: s, active_direction="sideways")
    with pytest.raises(ValueError):
        A.propagate(v.select("id", F.lit(0).alias("x")), e, "x", F.lit(0), lambda a, m: a, F.min)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_member_hop_distances_match_bfs(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    ids, pairs = _member_edges(spark, data_dir)
    adj = collections.defaultdict(set)
    for a, b in pairs:
        adj[a].add(b)
    want, frontier, hop = {ma.PERSONALIZED_SOURCE: 0.0}, [ma.PERSONALIZED_SOURCE], 0
    while frontier:
        hop += 1
        nxt = {y for x in frontier for y in adj[x] if y not in want}
        for y in nxt:
            want[y] = float(hop)
        frontier = list(nxt)
    got = {r.id: r.hops for r in ma.member_hop_distances(spark, data_dir).collect()}
    assert got == {i: want.get(i, float("inf")) for i in ids}


def test_pagerank_without_edges_or_vertices(spark):
    v = spark.createDataFrame([(1,), (2,)], "id long")
    no_edges = spark.createDataFrame([], "src long, dst long")
    assert as_map(A.pagerank(v, no_edges)) == {1: 0.15, 2: 0.15}
    assert A.pagerank(spark.createDataFrame([], "id long"), no_edges).collect() == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_member_textbook_personalized_pagerank_matches_python_model(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    ids, pairs = _member_edges(spark, data_dir)
    out = collections.defaultdict(list)
    for a, b in pairs:
        out[a].append(b)
    src = ma.PERSONALIZED_SOURCE
    rank, delta, senders = {src: 0.15}, {src: 0.15}, {src}
    while True:
        msgs = collections.defaultdict(float)
        for v in senders:
            if delta[v] > 0.001:
                for d in out[v]:
                    msgs[d] += delta[v] / len(out[v])
        if not msgs:
            break
        for v, s in msgs.items():
            delta[v] = 0.85 * s
            rank[v] = rank.get(v, 0.0) + delta[v]
        senders = set(msgs)
    got = {r.id: r.rank for r in ma.member_textbook_personalized_pagerank(spark, data_dir).collect()}
    assert got.keys() == set(ids)
    assert all(got[k] == pytest.approx(rank.get(k, 0.0), rel=1e-9, abs=1e-12) for k in ids)


def test_component_steps_send_nothing_through_the_driver(spark):
    pairs = spark.createDataFrame([(2, 1), (3, 2)], "hi long, lo long")
    least_nb, least_lo = spark.createDataFrame([(1, 2)], "u long, m long"), spark.createDataFrame([(2, 1), (3, 2)], "hi long, m long")
    for step in (A._large_star(pairs, least_nb), A._small_star(pairs, least_lo)):
        plan = step._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
