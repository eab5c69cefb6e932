"""Iterative algorithms over the member graph.

The graph is the one of :mod:`weft.plans.member_graph`: all members plus the
missing endpoints as vertices, distinct ``link_id`` rows as edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from weft.operators import algorithms as A
from weft.operators import graph as G
from weft.operators.growing import component_history
from weft.plans.member_graph import LINKS_SQL, VERTICES_SQL, member_graph, member_links, members, written_member_graph
from weft.session import materialize, release, scratch_path

RESET = 0.15
TOL = 0.001
PERSONALIZED_SOURCE = 1


def member_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, rank``: unnormalised PageRank, reset 0.15, tolerance 0.001."""
    g = written_member_graph(spark, data_dir)
    ranks = A.pagerank(g.vertices, g.edges, TOL, RESET)
    release(g.edges)
    return ranks


def member_personalized_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, rank``: PageRank seeded at member 1 with the overwriting update."""
    g = member_graph(spark, data_dir)
    return A.personalized_pagerank(g.vertices, g.edges, PERSONALIZED_SOURCE, TOL, RESET)


def member_core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, neighbors, core``: each vertex's distinct neighbours and the deepest k-core it belongs to."""
    g = member_graph(spark, data_dir)
    return A.core_numbers(g.vertices, g.edges)


def member_graph_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``month, new_links, links, vertices, components, largest``: how the linked members grew together.

    One row per calendar month (UTC) in which a link was made, for all links made
    up to its end.  ``largest`` counts the vertices of the largest component.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("created_at") / 86_400).cast("int"))
    links = materialize(member_links(spark, data_dir).select(F.trunc(day, "month").alias("month"), "src", "dst"), "dated-links")
    made = links.groupBy("month").agg(F.count(F.lit(1)).alias("new_links"))
    so_far = F.sum("new_links").over(Window.orderBy("month"))  # over one row per month
    history = materialize(made.withColumn("links", so_far).join(component_history(links, "month"), "month"), "history")
    release(links)
    return history


def member_profile_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per vertex with its degrees, triangles, component and PageRank, written as Parquet.

    Replaces what ``out_dir`` holds, so that a daily run can keep its place.
    """
    g = written_member_graph(spark, data_dir)
    components = materialize(A.connected_components(g.vertices, g.edges), "components")
    profile = (g.vertices
               .join(G.in_degrees(g.edges).withColumnRenamed("degree", "in_degree"), "id", "left")
               .join(G.out_degrees(g.edges).withColumnRenamed("degree", "out_degree"), "id", "left")
               .join(A.triangle_counts(g.vertices, g.edges), "id")
               .join(components, "id")
               .join(components.groupBy("component").agg(F.count(F.lit(1)).alias("component_size")), "component")
               .join(A.pagerank(g.vertices, g.edges, TOL, RESET), "id"))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    out_dir = out_dir or scratch_path(spark, "member-profile")
    profile.select("id", "is_member", count("in_degree"), count("out_degree"), "triangles", "component", "component_size", "rank").write.mode(
        "overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def member_hop_distances(spark: SparkSession, data_dir: str, source: int = PERSONALIZED_SOURCE) -> DataFrame:
    """``id, hops``: fewest directed links from member 1; +Infinity if unreachable.

    Built on the general propagation operator: a vertex that learns a shorter
    hop count passes it on along its out-links.
    """
    g = member_graph(spark, data_dir)
    inf = F.lit(float("inf"))
    start = g.vertices.select("id", F.when(F.col("id") == source, 0.0).otherwise(inf).alias("hops"))
    out = A.propagate(
        start, g.edges.select("src", "dst"), "hops", inf,
        update=lambda v, m: F.least(v, m),
        merge=F.min,
        to_dst=lambda sv, dv: F.when(sv + 1 < dv, sv + 1),
        active_direction="out",
    )
    return out.select("id", F.col("value").alias("hops"))


def member_textbook_personalized_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, rank``: PageRank seeded at member 1 where every recipient adds to its rank."""
    g = member_graph(spark, data_dir)
    return A.personalized_pagerank(g.vertices, g.edges, PERSONALIZED_SOURCE, TOL, RESET, accumulate=True)


def busiest_source(edges: DataFrame) -> int:
    """Id of the vertex with the most outgoing edges, lowest id on ties."""
    top = G.max_degree(G.out_degrees(edges)).first()
    if top is None:
        raise ValueError("the graph has no edges")
    return top["id"]


def member_shortest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, distance``: weighted distances from the busiest member; +Infinity if unreachable."""
    g = member_graph(spark, data_dir)
    return A.shortest_paths(g.vertices, g.edges, busiest_source(g.edges), "weight")


def max_reachable_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, best``: the highest member score among vertices that reach each vertex."""
    g = member_graph(spark, data_dir)
    return A.max_reachable(g.vertices, g.edges, "score")


def member_connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, component``: lowest id of each vertex's component, ignoring direction."""
    g = written_member_graph(spark, data_dir)
    components = A.connected_components(g.vertices, g.edges)
    release(g.edges)
    return components


def member_component_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """``component, size`` of every connected component."""
    cc = member_connected_components(spark, data_dir)
    return cc.groupBy("component").agg(F.count(F.lit(1)).alias("size"))


def components_masked_to_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, component``: labels from the whole graph, kept for members only."""
    cc = member_connected_components(spark, data_dir)
    known = members(spark, data_dir).select("id")
    return cc.join(known.hint("merge"), "id", "left_semi")  # all ids are too many to broadcast


def member_strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, component``: lowest id of each vertex's strongly connected component."""
    g = written_member_graph(spark, data_dir)
    components = A.strongly_connected_components(g.vertices, g.edges)
    release(g.edges)
    return components


def strong_components_per_weak(spark: SparkSession, data_dir: str) -> DataFrame:
    """``component, size, strong``: each connected component's size and strong-component count."""
    g = written_member_graph(spark, data_dir)
    weak = A.connected_components(g.vertices, g.edges)
    strong = A.strongly_connected_components(g.vertices, g.edges).withColumnRenamed("component", "scc")
    release(g.edges)
    both = weak.join(strong.hint("merge"), "id")
    return both.groupBy("component").agg(
        F.count(F.lit(1)).alias("size"), F.count_distinct("scc").alias("strong"))


def member_triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, triangles`` through each vertex of the simple undirected graph."""
    g = member_graph(spark, data_dir)
    return A.triangle_counts(g.vertices, g.edges)


def clustering_coefficient(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, degree, coefficient``: local clustering coefficient of each vertex."""
    g = member_graph(spark, data_dir)
    return A.clustering_coefficients(g.vertices, g.edges)


def pagerank_top_members(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """``position, id, name, rank``: the twenty highest-ranked vertices."""
    ranks = member_pagerank(spark, data_dir)
    top = ranks.orderBy(F.desc("rank"), F.asc("id")).limit(k)
    named = top.join(members(spark, data_dir).select("id", "name"), "id", "left")
    # The window runs over at most k rows.
    w = Window.orderBy(F.desc("rank"), F.asc("id"))
    return named.select(F.row_number().over(w).cast("int").alias("position"), "id", "name", "rank")


# Plain-SQL statements of the same results, over the raw tables by name.  The
# component statements enumerate every reachable pair, so they suit small data only.
_REACH_SQL = """
    e AS ({edges}),
    reach(id, other) AS (
        SELECT id, id FROM ({vertices})
        UNION
        SELECT r.id, e.b FROM reach r JOIN e ON e.a = r.other)
"""
_UNDIRECTED = f"SELECT src AS a, dst AS b FROM ({LINKS_SQL}) UNION SELECT dst, src FROM ({LINKS_SQL})"
_DIRECTED = f"SELECT DISTINCT src AS a, dst AS b FROM ({LINKS_SQL})"

CONNECTED_COMPONENTS_SQL = f"""
    WITH RECURSIVE {_REACH_SQL.format(edges=_UNDIRECTED, vertices=VERTICES_SQL)}
    SELECT id, min(other) AS component FROM reach GROUP BY id
"""
COMPONENT_SIZES_SQL = f"""
    SELECT component, count(*)::BIGINT AS size FROM ({CONNECTED_COMPONENTS_SQL}) GROUP BY component
"""
COMPONENTS_MASKED_SQL = f"""
    SELECT id, component FROM ({CONNECTED_COMPONENTS_SQL}) WHERE id IN (SELECT member_id FROM members)
"""
STRONG_COMPONENTS_SQL = f"""
    WITH RECURSIVE {_REACH_SQL.format(edges=_DIRECTED, vertices=VERTICES_SQL)}
    SELECT x.id, min(x.other) AS component
    FROM reach x JOIN reach y ON y.id = x.other AND y.other = x.id
    GROUP BY x.id
"""
STRONG_PER_WEAK_SQL = f"""
    SELECT w.component, count(*)::BIGINT AS size, count(DISTINCT s.component)::BIGINT AS strong
    FROM ({CONNECTED_COMPONENTS_SQL}) w JOIN ({STRONG_COMPONENTS_SQL}) s ON s.id = w.id
    GROUP BY w.component
"""
MAX_REACHABLE_SQL = f"""
    WITH RECURSIVE {_REACH_SQL.format(edges=_DIRECTED, vertices=VERTICES_SQL)},
    v AS ({VERTICES_SQL})
    SELECT r.other AS id, max(v.score) AS best FROM reach r JOIN v ON v.id = r.id GROUP BY r.other
"""
_SIMPLE = f"SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM ({LINKS_SQL}) WHERE src <> dst"
TRIANGLE_COUNTS_SQL = f"""
    WITH e AS ({_SIMPLE}),
    t AS (SELECT x.a, x.b, y.b AS c FROM e x JOIN e y ON x.b = y.a JOIN e z ON z.a = x.a AND z.b = y.b),
    per AS (SELECT id, count(*) AS n
            FROM (SELECT a AS id FROM t UNION ALL SELECT b FROM t UNION ALL SELECT c FROM t) GROUP BY id)
    SELECT v.id, coalesce(per.n, 0)::BIGINT AS triangles FROM ({VERTICES_SQL}) v LEFT JOIN per ON per.id = v.id
"""
CLUSTERING_SQL = f"""
    WITH e AS ({_SIMPLE}),
    deg AS (SELECT id, count(*) AS d FROM (SELECT a AS id FROM e UNION ALL SELECT b FROM e) GROUP BY id),
    tri AS ({TRIANGLE_COUNTS_SQL})
    SELECT tri.id, coalesce(deg.d, 0)::BIGINT AS degree,
           CASE WHEN deg.d >= 2 THEN tri.triangles / (deg.d * (deg.d - 1) / 2.0) END AS coefficient
    FROM tri LEFT JOIN deg ON deg.id = tri.id
"""
