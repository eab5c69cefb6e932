"""A property graph as a pair of DataFrames, and its one-pass operators.

``vertices`` has a unique ``id`` (long) plus attribute columns; ``edges`` has
``src`` and ``dst`` (long) plus attribute columns.  It is a directed multigraph:
parallel edges and loops are allowed.  Every operator here is a projection,
filter, join or aggregation over those two frames, so Catalyst prunes columns
and the aggregations combine on the map side before they shuffle.  Hub vertices
(one id at the end of a large share of edges) are absorbed by that map-side
combine, and by adaptive execution splitting skewed join partitions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weft.session import materialize


@dataclass(frozen=True)
class Graph:
    """Vertices ``(id, …)`` and edges ``(src, dst, …)``."""

    vertices: DataFrame
    edges: DataFrame

    def map_vertices(self, **exprs: Column) -> Graph:
        """Recompute vertex attributes; the structure is unchanged."""
        return Graph(self.vertices.select("id", *[e.alias(n) for n, e in exprs.items()]), self.edges)

    def map_edges(self, **exprs: Column) -> Graph:
        """Recompute edge attributes; the structure is unchanged."""
        keep = [c for c in self.edges.columns if c not in exprs]
        return Graph(self.vertices, self.edges.select(*keep, *[e.alias(n) for n, e in exprs.items()]))


def build_graph(
    vertices: DataFrame,
    edges: DataFrame,
    defaults: dict[str, Column] | None = None,
    known_flag: str | None = None,
) -> Graph:
    """Graph whose vertex table also holds every edge endpoint.

    Endpoints missing from ``vertices`` are added with the ``defaults`` (null
    for attributes without one).  ``known_flag`` names an optional boolean column
    that is true for the given vertices and false for the added ones.  Vertex ids
    in ``vertices`` must be unique.
    """
    defaults = defaults or {}
    endpoints = edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    missing = endpoints.join(vertices.select("id").hint("merge"), "id", "left_anti")  # all ids are too many to broadcast
    fill = [
        defaults.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name)
        for f in vertices.schema.fields
        if f.name != "id"
    ]
    added = missing.select("id", *fill)
    if known_flag:
        vertices = vertices.withColumn(known_flag, F.lit(True))
        added = added.withColumn(known_flag, F.lit(False))
    return Graph(vertices.unionByName(added), edges)


def triplets(g: Graph, src_attrs: list[str], dst_attrs: list[str],
             vertices: DataFrame | None = None) -> DataFrame:
    """Each edge with chosen attributes of both endpoints, prefixed ``src_``/``dst_``.

    Only the named attributes are joined; ``vertices`` may be any table keyed by
    ``id`` (the graph's by default).  Endpoints absent from it get nulls.
    """
    v = vertices if vertices is not None else g.vertices
    out = g.edges
    if src_attrs:
        s = v.select(F.col("id").alias("src"), *[F.col(a).alias(f"src_{a}") for a in src_attrs])
        out = out.join(s, "src", "left")
    if dst_attrs:
        d = v.select(F.col("id").alias("dst"), *[F.col(a).alias(f"dst_{a}") for a in dst_attrs])
        out = out.join(d, "dst", "left")
    return out


def map_triplets(g: Graph, src_attrs: list[str], dst_attrs: list[str], **exprs: Column) -> Graph:
    """Recompute edge attributes from the edge and its endpoints' attributes.

    ``exprs`` may use the edge's columns and ``src_<attr>`` / ``dst_<attr>``
    for the named endpoint attributes; the structure is unchanged.
    """
    t = triplets(g, src_attrs, dst_attrs)
    keep = [c for c in g.edges.columns if c not in exprs]
    return Graph(g.vertices, t.select(*keep, *[e.alias(n) for n, e in exprs.items()]))


def counts(g: Graph) -> DataFrame:
    """One row: ``num_vertices, num_edges`` (loops and parallel edges counted)."""
    nv = g.vertices.agg(F.count(F.lit(1)).alias("num_vertices"))
    ne = g.edges.agg(F.count(F.lit(1)).alias("num_edges"))
    return nv.crossJoin(ne)


def in_degrees(edges: DataFrame) -> DataFrame:
    """``id, degree`` for vertices with at least one incoming edge."""
    return edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("degree"))


def out_degrees(edges: DataFrame) -> DataFrame:
    """``id, degree`` for vertices with at least one outgoing edge."""
    return edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("degree"))


def degrees(edges: DataFrame) -> DataFrame:
    """``id, degree``: in plus out; a loop adds 2."""
    ends = edges.select(F.explode(F.array("src", "dst")).alias("id"))
    return ends.groupBy("id").agg(F.count(F.lit(1)).alias("degree"))


def max_degree(deg: DataFrame) -> DataFrame:
    """The ``id, degree`` row of highest degree, lowest id on ties (a top-1)."""
    return deg.orderBy(F.desc("degree"), F.asc("id")).limit(1)


def reverse(g: Graph) -> Graph:
    """Reverse every edge."""
    others = [c for c in g.edges.columns if c not in ("src", "dst")]
    e = g.edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), *others)
    return Graph(g.vertices, e)


def subgraph(g: Graph, vpred: Column | None = None, epred: Column | None = None, end_attrs: list[str] | None = None) -> Graph:
    """Keep passing vertices, and passing edges whose two ends both survive.

    ``epred`` may also use the vertex attributes in ``end_attrs``, as
    ``src_<name>`` and ``dst_<name>``.
    """
    v = g.vertices.where(vpred) if vpred is not None else g.vertices
    e = triplets(g, end_attrs, end_attrs) if end_attrs else g.edges
    e = e.where(epred).select(*g.edges.columns) if epred is not None else g.edges
    ids = v.select("id")
    e = e.join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
    e = e.join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi")
    return Graph(v, e)


def mask(g: Graph, other: Graph) -> Graph:
    """Keep vertices and ``(src, dst)`` edges also present in ``other``."""
    v = g.vertices.join(other.vertices.select("id"), "id", "left_semi")
    e = g.edges.join(other.edges.select("src", "dst").distinct(), ["src", "dst"], "left_semi")
    return Graph(v, e)


def remove_self_edges(edges: DataFrame) -> DataFrame:
    """Drop loops."""
    return edges.where(F.col("src") != F.col("dst"))


def group_edges(edges: DataFrame, *aggs: Column) -> DataFrame:
    """Merge parallel edges of the same direction: one row per ``(src, dst)``."""
    return edges.groupBy("src", "dst").agg(*aggs)


def canonical_edges(edges: DataFrame, *aggs: Column) -> DataFrame:
    """Point edges from the lower to the higher id and merge the duplicates."""
    lo = F.least("src", "dst").alias("src")
    hi = F.greatest("src", "dst").alias("dst")
    others = [c for c in edges.columns if c not in ("src", "dst")]
    return edges.select(lo, hi, *others).groupBy("src", "dst").agg(*aggs)


def simple_undirected(edges: DataFrame) -> DataFrame:
    """``src < dst`` pairs of the simple undirected graph: no loops, no repeats."""
    return (
        edges.where(F.col("src") != F.col("dst"))
        .select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
        .distinct()
    )


def aggregate_by_vertex(g: Graph, table: DataFrame, *aggs: Column, key: str = "id") -> DataFrame:
    """Reduce ``table`` rows per vertex id, dropping ids that are not vertices."""
    reduced = table.groupBy(F.col(key).alias("id")).agg(*aggs)
    return reduced.join(g.vertices.select("id"), "id", "left_semi")


def _one_row_per_id(table: DataFrame) -> DataFrame:
    """``table`` with the lowest row of each ``id``, so that a join never multiplies vertices."""
    rest = [F.col(c) for c in table.columns if c != "id"]
    return table.groupBy("id").agg(F.min(F.struct(*rest)).alias("_row")).select("id", "_row.*") if rest else table.distinct()


def join_vertices(g: Graph, table: DataFrame, **updates: Column) -> Graph:
    """Update matched vertices with ``updates``; unmatched ones keep their values.

    Of several ``table`` rows with one ``id`` the lowest counts.  Update
    expressions may use the table's columns and the vertex columns.
    """
    marked = _one_row_per_id(table).withColumn("_matched", F.lit(True))
    joined = g.vertices.join(marked, "id", "left")
    cols = [
        F.when(F.col("_matched"), updates[c]).otherwise(F.col(c)).alias(c) if c in updates else F.col(c)
        for c in g.vertices.columns
    ]
    return Graph(joined.select(*cols), g.edges)


def outer_join_vertices(g: Graph, table: DataFrame, **exprs: Column) -> Graph:
    """Recompute every vertex from its values and its optional ``table`` row, the lowest if it has several."""
    joined = g.vertices.join(_one_row_per_id(table), "id", "left")
    return Graph(joined.select("id", *[e.alias(n) for n, e in exprs.items()]), g.edges)


def aggregate_messages(
    g: Graph,
    to_dst: Column | None,
    to_src: Column | None,
    merge,
    src_attrs: list[str] | None = None,
    dst_attrs: list[str] | None = None,
) -> DataFrame:
    """``id, msg``: messages along triplets, merged per receiving vertex.

    ``to_dst`` and ``to_src`` are expressions over the triplet; a null message
    is not sent.  ``merge`` maps the message column to an aggregate.  Vertices
    with no message are absent.
    """
    t = triplets(g, src_attrs or [], dst_attrs or [])
    parts = []
    if to_dst is not None:
        parts.append(t.select(F.col("dst").alias("id"), to_dst.alias("msg")))
    if to_src is not None:
        parts.append(t.select(F.col("src").alias("id"), to_src.alias("msg")))
    msgs = parts[0]
    for p in parts[1:]:
        msgs = msgs.unionByName(p)
    return msgs.where(F.col("msg").isNotNull()).groupBy("id").agg(merge(F.col("msg")).alias("msg"))


def _facing(g: Graph, direction: str) -> Graph:
    """The graph with its edges turned so that each vertex's neighbours are where its edges lead."""
    out = g.edges.select("src", "dst")
    back = g.edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return Graph(g.vertices, {"out": out, "in": back, "either": out.unionByName(back)}[direction])


def neighbor_ids(g: Graph, direction: str = "out") -> DataFrame:
    """``id, neighbors``: sorted neighbour ids, one entry per edge; empty when none.

    ``direction``: ``out`` for the targets of a vertex's edges, ``in`` for the
    sources of edges to it, ``either`` for both (a loop then counts twice).
    """
    g = _facing(g, direction)
    lists = g.edges.groupBy(F.col("src").alias("id")).agg(F.sort_array(F.collect_list("dst")).alias("neighbors"))
    joined = g.vertices.select("id").join(lists, "id", "left")
    empty = F.array().cast("array<bigint>")
    return joined.select("id", F.coalesce("neighbors", empty).alias("neighbors"))


def neighbors(g: Graph, attrs: list[str], vertices: DataFrame | None = None, direction: str = "out") -> DataFrame:
    """``id, neighbors``: neighbours as structs ``(id, *attrs)`` sorted by id; ``direction`` as in :func:`neighbor_ids`."""
    g = _facing(g, direction)
    t = triplets(g, [], attrs, vertices)
    entry = F.struct(F.col("dst").alias("id"), *[F.col(f"dst_{a}").alias(a) for a in attrs])
    lists = t.groupBy(F.col("src").alias("id")).agg(F.sort_array(F.collect_list(entry)).alias("neighbors"))
    joined = g.vertices.select("id").join(lists, "id", "left")
    empty_type = lists.schema["neighbors"].dataType.simpleString()
    return joined.select("id", F.coalesce("neighbors", F.array().cast(empty_type)).alias("neighbors"))


def transition_weights(edges: DataFrame) -> DataFrame:
    """Edges with ``transition`` = 1 / out-degree of the source.

    The degrees are written first, so that the join can split a hub's edges.
    """
    deg = materialize(out_degrees(edges).withColumnRenamed("id", "src"), "degrees")
    return edges.join(deg, "src").withColumn("transition", 1.0 / F.col("degree")).drop("degree")
