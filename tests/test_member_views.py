"""Member-graph views against SQL, and the corrected edge cases of the graph, key and stream operators."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck
from weft.operators import graph as G
from weft.operators.algorithms import NoConvergence, propagate
from weft.plans import member_views as mv
from weft.streaming import jobs


@pytest.mark.parametrize("job,sql", [
    (mv.member_graph_mask, mv.MEMBER_GRAPH_MASK_SQL), (mv.older_mentor_subgraph, mv.OLDER_MENTOR_SQL),
    (mv.member_latest_updates, mv.LATEST_UPDATES_SQL), (mv.role_mixing_matrix, mv.ROLE_MIXING_SQL)])
def test_views_match_their_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql)


def small(spark):
    v = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id long, name string")
    return G.Graph(v, spark.createDataFrame([(1, 2), (1, 2), (3, 1), (2, 2)], "src long, dst long"))


def test_neighbours_in_each_direction(spark):
    ids = lambda d: {r.id: r.neighbors for r in G.neighbor_ids(small(spark), d).collect()}
    assert ids("out") == {1: [2, 2], 2: [2], 3: [1]}
    assert ids("in") == {1: [3], 2: [1, 1, 2], 3: []}
    assert ids("either") == {1: [2, 2, 3], 2: [1, 1, 2, 2], 3: [1]}
    named = {r.id: [tuple(n) for n in r.neighbors] for r in G.neighbors(small(spark), ["name"], direction="in").collect()}
    assert named == {1: [(3, "c")], 2: [(1, "a"), (1, "a"), (2, "b")], 3: []}


def test_directory_counts_every_link(spark, sf0001):
    r = mv.member_neighbor_directory(spark, sf0001).agg(
        F.sum(F.size("followers")).alias("f"), F.sum(F.size("contacts")).alias("c")).first()
    assert r.f == spark.read.parquet(f"{sf0001}/member_links.parquet").select("link_id").distinct().count()
    assert r.c == 2 * r.f


def test_repeated_ids_do_not_multiply_vertices(spark):
    table = spark.createDataFrame([(1, 7), (1, 5), (9, 1)], "id long, extra int")
    joined = G.join_vertices(small(spark), table, name=F.col("extra").cast("string")).vertices
    assert {tuple(r) for r in joined.collect()} == {(1, "5"), (2, "b"), (3, "c")} and joined.count() == 3
    assert G.outer_join_vertices(small(spark), table, x=F.col("extra")).vertices.count() == 3


def test_propagation_stopped_at_its_limit_raises(spark):
    chain = G.Graph(spark.range(6), spark.createDataFrame([(i, i + 1) for i in range(5)], "src long, dst long"))
    run = lambda n: propagate(chain.vertices.withColumn("v", F.col("id")), chain.edges, "v", F.lit(99), F.least, F.min,
                              to_dst=lambda s, d: F.when(s < d, s), max_iter=n)
    with pytest.raises(NoConvergence):
        run(2)
    assert {r.value for r in run(9).collect()} == {0}


def test_a_table_is_not_appended_to_with_another_checkpoint(spark, scratch):
    spark.range(3).write.parquet(f"{scratch}/in")
    stream = lambda: spark.readStream.schema("id long").parquet(f"{scratch}/in")
    jobs.append_to_table(stream(), f"{scratch}/table", f"{scratch}/one")
    spark.range(3, 5).write.mode("append").parquet(f"{scratch}/in")
    with pytest.raises(ValueError):
        jobs.append_to_table(stream(), f"{scratch}/table", f"{scratch}/two")
    jobs.append_to_table(stream(), f"{scratch}/table", f"{scratch}/one")
    assert spark.read.parquet(f"{scratch}/table").count() == 5
