"""Jobs over the raw edge-list export ``edge_lines``, and over generated graphs.

An edge-list line ``src<sep>dst`` is one directed edge; repeats and loops are
kept, comment (``#``) and empty lines are skipped.  The vertices are all ids
that occur in edges.  Jobs write their files to ``out_dir``, or else to a fresh folder
under the checkpoint folder, and log the graph's vertex and
edge counts (and PageRank its total rank) through the ``weft`` logger.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.operators import algorithms as A
from weft.operators import graph as G
from weft.operators.distances import effective_diameter
from weft.operators.sampling import bernoulli_sample
from weft.operators.ties import neighbor_counts
from weft.sources.generators import lognormal_graph
from weft.sources.sinks import write_kv_text, write_text_lines
from weft.sources.tables import read_table
from weft.sources.text import parse_edge_lines
from weft.session import materialize, release, scratch_path

log = logging.getLogger("weft")

RESET = 0.15
TOL = 0.001
SAMPLE_FRACTION = 0.1
# The shortest-path source of the generated graph.
SSSP_SOURCE = 3


def edge_list_edges(spark: SparkSession, data_dir: str, canonical: bool = False) -> DataFrame:
    """``line_id, src, dst``: one directed edge per edge line.

    With ``canonical``, each edge points from the lower to the higher id;
    repeated edges are kept.
    """
    lines = read_table(spark, data_dir, "edge_lines").select("line_id", "line")
    edges = parse_edge_lines(lines).select("line_id", "src", "dst")
    if canonical:
        edges = edges.select("line_id", F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
    return edges


def edge_list_graph(spark: SparkSession, data_dir: str, canonical: bool = False) -> G.Graph:
    """The edge-list graph: vertices ``id`` are the distinct endpoints."""
    edges = edge_list_edges(spark, data_dir, canonical)
    vertices = edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    return G.Graph(vertices, edges)


def written_edge_list_graph(spark: SparkSession, data_dir: str) -> G.Graph:
    """:func:`edge_list_graph` without ``line_id``, written once, for loops that read it often: its lines are parsed a single time."""
    edges = materialize(edge_list_edges(spark, data_dir).select("src", "dst"), "edges")
    return G.Graph(materialize(edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct(), "vertices"), edges)


def edge_list_canonical_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, src, dst``: every edge line pointed from the lower to the higher id."""
    return edge_list_edges(spark, data_dir, canonical=True)


def edge_list_graph_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``num_vertices, num_edges`` of the edge-list graph."""
    return G.counts(edge_list_graph(spark, data_dir))


def _report_counts(g: G.Graph) -> None:
    c = G.counts(g).first()
    log.info("edge-list graph: %d vertices, %d edges", c["num_vertices"], c["num_edges"])


def edge_list_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, rank``: unnormalised PageRank, reset 0.15, tolerance 0.001."""
    g = written_edge_list_graph(spark, data_dir)
    ranks = A.pagerank(g.vertices, g.edges, TOL, RESET)
    release(g.edges)
    return ranks


def edge_list_pagerank_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """``id, rank``; logs the counts and the total rank, and writes ``id<TAB>rank``."""
    g = written_edge_list_graph(spark, data_dir)
    ranks = materialize(A.pagerank(g.vertices, g.edges, TOL, RESET), "ranks")
    _report_counts(g)
    release(g.vertices, g.edges)
    log.info("edge-list total rank: %r", rank_total(ranks).first()["total_rank"])
    write_kv_text(ranks, "id", "rank", out_dir or scratch_path(spark, "ranks-text"), mode="overwrite")
    return ranks


def rank_total(ranks: DataFrame) -> DataFrame:
    """One row: ``total_rank``, the sum of all ranks."""
    return ranks.agg(F.coalesce(F.sum("rank"), F.lit(0.0)).alias("total_rank"))


def edge_list_rank_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """``total_rank`` of the edge-list PageRank."""
    return rank_total(edge_list_pagerank(spark, data_dir))


def edge_list_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, component``: smallest id of each vertex's component, ignoring direction."""
    g = written_edge_list_graph(spark, data_dir)
    components = A.connected_components(g.vertices, g.edges)
    release(g.edges)
    return components


def edge_list_components_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """``component``: the distinct labels; logs the counts and writes one label per line."""
    g = written_edge_list_graph(spark, data_dir)
    labels = materialize(A.connected_components(g.vertices, g.edges).select("component").distinct(), "labels")
    _report_counts(g)
    release(g.vertices, g.edges)
    write_text_lines(labels, "component", out_dir or scratch_path(spark, "labels-text"), mode="overwrite")
    return labels


def edge_list_component_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """``component, size`` of every connected component."""
    cc = edge_list_components(spark, data_dir)
    return cc.groupBy("component").agg(F.count(F.lit(1)).alias("size"))


def edge_list_triangles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``triangles``: triangles of the simple undirected edge-list graph; logs the counts."""
    g = edge_list_graph(spark, data_dir)
    _report_counts(g)
    return A.triangle_total(g.edges)


def _largest(labels: DataFrame, edges: DataFrame) -> tuple[int, int]:
    """Vertices of the largest component, and the edges inside; of equally large ones, that with the lowest label."""
    top = labels.groupBy("component").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "component").first()
    if top is None:
        return 0, 0
    inside = labels.where(F.col("component") == top["component"]).select("id")
    for end in ("src", "dst"):
        edges = edges.join(inside.withColumnRenamed("id", end), end, "left_semi")
    return top["n"], edges.count()


def edge_list_statistics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row that describes the graph: size, largest components, triangles, clustering and effective diameter.

    ``clustering`` is the mean over all vertices of the share of a vertex's
    pairs of neighbours that are joined, and ``effective_diameter`` the distance
    within which 90% of all connected pairs lie (see
    :func:`weft.operators.distances.effective_diameter` for its precision).
    """
    g = written_edge_list_graph(spark, data_dir)
    vertices, edges = g.vertices, g.edges
    weak = materialize(A.connected_components(vertices, edges), "weak")
    strong = materialize(A.strongly_connected_components(vertices, edges), "strong")
    n = F.col("neighbors")
    joined = F.when(n > 1, 2 * F.col("triangles") / (n * (n - 1))).otherwise(0.0)
    corners, clustering = (A.triangle_counts(vertices, edges).join(neighbor_counts(vertices, edges), "id")
                           .agg(F.coalesce(F.sum("triangles"), F.lit(0)), F.coalesce(F.avg(joined), F.lit(0.0))).first())
    row = (vertices.count(), edges.count(), *_largest(weak, edges), *_largest(strong, edges), corners // 3, clustering,
           effective_diameter(weak, edges))
    release(edges, vertices, weak, strong)
    return spark.createDataFrame([row], "vertices long, edges long, weak_vertices long, weak_edges long, strong_vertices long, "
                                        "strong_edges long, triangles long, clustering double, effective_diameter long")


def edge_list_sample_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         seed: int | None = None) -> DataFrame:
    """``line_id, line`` of a random tenth of all raw lines, comments included.

    Each line is kept independently with probability 0.1; without ``seed`` the
    choice differs between runs.  The kept lines are also written as one text
    file.  The sample is written to the checkpoint folder first, so
    the file holds exactly the returned rows.
    """
    lines = read_table(spark, data_dir, "edge_lines").select("line_id", "line")
    kept = materialize(bernoulli_sample(lines, SAMPLE_FRACTION, seed), "sample")
    write_text_lines(kept, "line", out_dir or scratch_path(spark, "sample-text"), single_file=True, mode="overwrite")
    return kept


def lognormal_size(spark: SparkSession, data_dir: str) -> int:
    """Vertex count for the generated graph: that of the edge-list graph."""
    return edge_list_graph_counts(spark, data_dir).first()["num_vertices"]


def generate_lognormal_graph(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """``src, dst, attr``: edges of a log-normal graph (mu 4, sigma 1.3).

    The graph has as many vertices as the edge-list graph, so it grows with the
    data.
    """
    return lognormal_graph(spark, lognormal_size(spark, data_dir), seed=seed).edges


def lognormal_degree_histogram(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """``degree, vertices``: how many vertices of the generated graph have each out-degree."""
    g = lognormal_graph(spark, lognormal_size(spark, data_dir), seed=seed)
    return g.vertices.groupBy("degree").agg(F.count(F.lit(1)).alias("vertices"))


def lognormal_graph_sssp_job(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """``id, distance``: shortest paths from vertex 3 of a generated log-normal graph.

    Edge attributes (all 1) are the distances, so a distance is a hop count;
    unreachable vertices get +Infinity.
    """
    g = lognormal_graph(spark, lognormal_size(spark, data_dir), seed=seed)
    return A.shortest_paths(g.vertices, g.edges, SSSP_SOURCE, "attr")


# Plain-SQL statements of the same results, over the raw tables by name.
EDGES_SQL = r"""
    SELECT line_id, CAST(f[1] AS BIGINT) AS src, CAST(f[2] AS BIGINT) AS dst
    FROM (SELECT line_id, regexp_extract_all(line, '[^ \t\r\f]+') AS f FROM edge_lines
          WHERE line <> '' AND NOT starts_with(line, '#'))
    WHERE TRY_CAST(f[1] AS BIGINT) IS NOT NULL AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
"""
EDGE_LIST_CANONICAL_SQL = f"SELECT line_id, least(src, dst) AS src, greatest(src, dst) AS dst FROM ({EDGES_SQL})"
EDGE_LIST_GRAPH_COUNTS_SQL = f"""
    SELECT (SELECT count(*) FROM (SELECT src FROM ({EDGES_SQL}) UNION SELECT dst FROM ({EDGES_SQL})))::BIGINT
               AS num_vertices,
           (SELECT count(*) FROM ({EDGES_SQL}))::BIGINT AS num_edges
"""
EDGE_LIST_TRIANGLES_SQL = f"""
    WITH e AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM ({EDGES_SQL}) WHERE src <> dst)
    SELECT count(*)::BIGINT AS triangles
    FROM e x JOIN e y ON x.b = y.a JOIN e z ON z.a = x.a AND z.b = y.b
"""
_EDGE_VERTICES = f"SELECT src AS id FROM ({EDGES_SQL}) UNION SELECT dst FROM ({EDGES_SQL})"
EDGE_LIST_COMPONENTS_SQL = f"""
    WITH RECURSIVE e AS (SELECT src AS a, dst AS b FROM ({EDGES_SQL}) UNION SELECT dst, src FROM ({EDGES_SQL})),
    reach(id, other) AS (
        SELECT id, id FROM ({_EDGE_VERTICES})
        UNION
        SELECT r.id, e.b FROM reach r JOIN e ON e.a = r.other)
    SELECT id, min(other) AS component FROM reach GROUP BY id
"""
EDGE_LIST_COMPONENT_LABELS_SQL = f"SELECT DISTINCT component FROM ({EDGE_LIST_COMPONENTS_SQL})"
EDGE_LIST_COMPONENT_SIZES_SQL = f"""
    SELECT component, count(*)::BIGINT AS size FROM ({EDGE_LIST_COMPONENTS_SQL}) GROUP BY component
"""
