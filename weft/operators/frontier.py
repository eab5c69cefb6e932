"""What loops over a graph need to follow only what changed: edges looked up by one end, and values kept as updates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.session import keep_partitioned, materialize, release

# Edges of one vertex that stay together; a vertex with more has them dealt over several partitions.
PIECE_EDGES = 500_000

# Written rounds of updates that are kept apart before they are merged into one table.
FOLD_ROUNDS = 8


class EdgeIndex:
    """Edges kept partitioned by one ``end``, so that a round moves only the vertices it starts from.

    A vertex cut splits the hubs: the edges of a vertex with more than
    ``piece_edges`` are dealt over several partitions, and only the vertex's
    own row is copied to each of them.  ``degrees`` (``<end>, _deg``) saves a
    count where the caller has one.
    """

    def __init__(self, edges: DataFrame, end: str = "src", degrees: DataFrame | None = None, piece_edges: int | None = None):
        piece_edges = piece_edges or PIECE_EDGES
        if degrees is None:
            degrees = edges.groupBy(end).agg(F.count(F.lit(1)).alias("_deg"))
        self._end = end
        self._hubs = materialize(degrees.where(F.col("_deg") > piece_edges)
                                 .select(F.col(end).alias("_hub"), F.ceil(F.col("_deg") / piece_edges).alias("_pieces")), "hubs")
        self._cut = not self._hubs.isEmpty()
        if self._cut:
            piece = F.pmod(F.xxhash64(*edges.columns), F.coalesce("_pieces", F.lit(1)))
            edges = edges.join(self._hubs, edges[end] == F.col("_hub"), "left").withColumn("_piece", piece).drop("_hub", "_pieces")
            self.edges = keep_partitioned(edges, end, "_piece")
        else:
            self.edges = keep_partitioned(edges, end)

    def meet(self, vertices: DataFrame) -> DataFrame:
        """The edges at ``vertices``, with the vertices' other columns in place of ``id``."""
        if not self._cut:
            return vertices.withColumnRenamed("id", self._end).join(self.edges, self._end)
        copies = vertices.join(self._hubs, F.col("id") == F.col("_hub"), "left").withColumn(
            "_piece", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("_pieces", F.lit(1)) - 1))).drop("_hub", "_pieces")
        return copies.withColumnRenamed("id", self._end).join(self.edges, [self._end, "_piece"]).drop("_piece")

    def close(self) -> None:
        """Let go of the kept edges."""
        self.edges.unpersist()
        release(self._hubs)


class Versions:
    """``id, value`` of many vertices under change.

    A round's updates are kept as they were written, so a round with few
    updates writes little.  Every :data:`FOLD_ROUNDS` rounds the older ones are
    merged and their folders deleted.
    """

    def __init__(self, values: DataFrame):
        self._parts = [materialize(values.select("id", "value"), "values")]

    def put(self, updates: DataFrame) -> None:
        """Add new values, one row per vertex, as :func:`materialize` returned them."""
        self._parts.append(updates)
        if len(self._parts) > FOLD_ROUNDS:
            *older, newest = self._parts  # the loop still reads the newest
            merged = materialize(_latest(older), "values")
            release(*older)
            self._parts = [merged, newest]

    def every(self) -> DataFrame:
        """All values a vertex had since the last merge."""
        out = self._parts[0].select("id", "value")
        for part in self._parts[1:]:
            out = out.unionByName(part.select("id", "value"))
        return out

    def current(self) -> DataFrame:
        """``id, value``: the newest value of every vertex."""
        return _latest(self._parts)

    def close(self) -> DataFrame:
        """The final values as one written table; the updates are deleted."""
        final = materialize(self.current(), "values")
        release(*self._parts)
        return final


def _latest(parts: list[DataFrame]) -> DataFrame:
    if len(parts) == 1:
        return parts[0].select("id", "value")
    dated = [p.select("id", "value", F.lit(at).alias("_at")) for at, p in enumerate(parts)]
    out = dated[0]
    for p in dated[1:]:
        out = out.unionByName(p)
    return out.groupBy("id").agg(F.max_by("value", "_at").alias("value"))
