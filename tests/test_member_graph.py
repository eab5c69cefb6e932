"""One-pass member-graph jobs against their SQL statements, and small graph cases."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck
from weft.operators import graph as G
from weft.plans import member_graph as mg

CASES = [
    (mg.member_graph_build, mg.MEMBER_GRAPH_BUILD_SQL),
    (mg.member_graph_counts, mg.MEMBER_GRAPH_COUNTS_SQL),
    (mg.member_in_degrees, mg.IN_DEGREES_SQL),
    (mg.member_out_degrees, mg.OUT_DEGREES_SQL),
    (mg.member_total_degrees, mg.TOTAL_DEGREES_SQL),
    (mg.max_degree_members, mg.MAX_DEGREE_SQL),
    (mg.scale_link_weights, mg.SCALE_LINK_WEIGHTS_SQL),
    (mg.link_transition_weights, mg.TRANSITION_SQL),
    (mg.reverse_member_links, mg.REVERSE_SQL),
    (mg.member_link_triplets, mg.TRIPLETS_SQL),
    (mg.member_neighbor_ids, mg.NEIGHBOR_IDS_SQL),
    (mg.member_neighbors, mg.NEIGHBORS_SQL),
    (mg.older_followers, mg.OLDER_FOLLOWERS_SQL),
    (mg.members_with_out_degree, mg.OUT_DEGREE_ALL_SQL),
    (mg.score_totals_by_member, mg.SCORE_TOTALS_SQL),
    (mg.apply_score_updates, mg.APPLY_SCORES_SQL),
    (mg.canonical_member_links, mg.CANONICAL_SQL),
    (mg.drop_self_links, mg.DROP_SELF_SQL),
    (mg.merge_parallel_links, mg.MERGE_PARALLEL_SQL),
    (mg.known_member_subgraph, mg.KNOWN_SUBGRAPH_SQL),
    (mg.dangling_link_endpoints, mg.DANGLING_SQL),
    (mg.reciprocal_links, mg.RECIPROCAL_SQL),
    (mg.in_degree_distribution, mg.IN_DEGREE_DISTRIBUTION_SQL),
    (mg.seeded_split_links, mg.SEEDED_SPLIT_SQL),
    (mg.incoming_link_weights, mg.INCOMING_WEIGHTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, folder):
    data_dir = os.path.join(data_root, folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def people(spark):
    v = spark.createDataFrame(
        [(1, "A", 28), (2, "B", 27), (3, "C", 65), (4, "D", 42), (5, "E", 55), (6, "F", 50)],
        "id long, name string, age int")
    e = spark.createDataFrame(
        [(2, 1, 7), (2, 4, 2), (3, 2, 4), (3, 6, 3), (4, 1, 1), (5, 2, 2), (5, 3, 8), (5, 6, 3)],
        "src long, dst long, weight int")
    return G.Graph(v, e)


def test_people_degrees(spark):
    g = people(spark)

    def as_map(df):
        return {r.id: r.degree for r in df.collect()}

    assert as_map(G.in_degrees(g.edges)) == {1: 2, 2: 2, 3: 1, 4: 1, 6: 2}
    assert as_map(G.out_degrees(g.edges)) == {2: 2, 3: 2, 4: 1, 5: 3}
    assert as_map(G.degrees(g.edges)) == {1: 2, 2: 4, 3: 3, 4: 2, 5: 3, 6: 2}
    t = G.triplets(g, ["age"], ["age"]).where(F.col("src_age") > F.col("dst_age"))
    mean = {r.dst: r.m for r in t.groupBy("dst").agg(F.avg("src_age").alias("m")).collect()}
    assert mean == {1: 42.0, 2: 60.0, 6: 60.0}


def test_map_triplets_recomputes_edges_from_endpoints(spark):
    g = people(spark)
    gap = G.map_triplets(g, ["age"], ["age"], weight=(F.col("src_age") - F.col("dst_age")).cast("int"))
    got = {(r.src, r.dst): r.weight for r in gap.edges.collect()}
    ages = {1: 28, 2: 27, 3: 65, 4: 42, 5: 55, 6: 50}
    assert got == {(a, b): ages[a] - ages[b] for a, b in got}
    assert len(got) == 8 and gap.vertices is g.vertices


def test_build_adds_missing_vertices(spark):
    v = spark.createDataFrame([(i, f"n{i}", "r") for i in (2, 3, 4, 5, 7)], "id long, name string, role string")
    e = spark.createDataFrame([(3, 7), (5, 3), (2, 5), (5, 7), (4, 0), (5, 0)], "src long, dst long")
    g = G.build_graph(v, e, defaults={"role": F.lit("Missing")})
    assert sorted(r.id for r in g.vertices.collect()) == [0, 2, 3, 4, 5, 7]
    sub = G.subgraph(g, vpred=F.col("role") != "Missing")
    assert sub.vertices.count() == 5 and sub.edges.count() == 4


def test_reverse_twice_is_identity(spark, sf001):
    links = mg.member_links(spark, sf001)
    twice = G.reverse(G.reverse(G.Graph(None, links))).edges
    cols = ["link_id", "src", "dst", "weight", "relation"]
    assert sorted(twice.select(cols).collect()) == sorted(links.select(cols).collect())


def test_degree_sums(spark, sf001):
    n_edges = mg.member_links(spark, sf001).count()
    assert mg.member_in_degrees(spark, sf001).agg(F.sum("degree")).first()[0] == n_edges
    assert mg.member_total_degrees(spark, sf001).agg(F.sum("degree")).first()[0] == 2 * n_edges


def test_split_is_disjoint_and_complete(spark, sf001):
    from weft.operators.sampling import seeded_split
    links = mg.member_links(spark, sf001)
    a, b = seeded_split(links, "link_id", 0.1, 42)
    assert a.count() + b.count() == links.count()
    assert a.join(b, "link_id").count() == 0
    # The split does not depend on partitioning.
    again, _ = seeded_split(links.repartition(3), "link_id", 0.1, 42)
    assert sorted(r.link_id for r in a.collect()) == sorted(r.link_id for r in again.collect())


def test_in_degree_quantiles_within_error(spark, sf001):
    degs = sorted(r.degree for r in mg.member_in_degrees(spark, sf001).collect())
    n = len(degs)
    for r in mg.approx_in_degree_quantiles(spark, sf001).collect():
        below = sum(1 for d in degs if d < r.in_degree)
        above = sum(1 for d in degs if d > r.in_degree)
        assert r.in_degree in degs
        assert below <= r.q * n + 0.01 * n and above <= (1 - r.q) * n + 0.01 * n


def test_apply_scores_writes_vertex_table(spark, sf0001, scratch):
    out = os.path.join(scratch, "scores")
    result = mg.apply_score_updates(spark, sf0001, out)
    written = spark.read.parquet(out)
    assert written.count() == result.count() == mg.member_graph_build(spark, sf0001).count()


def test_a_loop_s_graph_is_the_member_graph_without_a_broadcast(spark, sf0001):
    plain, g = mg.member_graph(spark, sf0001), mg.written_member_graph(spark, sf0001)
    assert "BroadcastHashJoin" not in plain.vertices._jdf.queryExecution().executedPlan().toString()
    assert sorted(g.vertices.collect()) == sorted(plain.vertices.select("id", "is_member").collect())
    assert sorted(g.edges.collect()) == sorted(plain.edges.select("src", "dst").collect())
    assert not any("member_links" in f for f in g.edges.inputFiles())
