"""Iterative graph algorithms as loops of DataFrame jobs.

Each round is an ordinary Catalyst plan: a join of the current frontier (or
label table) with the edges, an aggregation per receiving vertex, and an
update.  The round's result is written to the reliable checkpoint folder, which
cuts the lineage (plans do not grow with the round count) and lets a lost
executor cost one round, not the job.  Only a row count or an emptiness check
returns to the driver between rounds.

Edges are shuffled once, hash-partitioned on the join key with the edges of hubs
dealt over several partitions, and reused by every round; the per-round shuffles
move only the frontier and the messages, which combine on the map side before
they are exchanged.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weft.operators.frontier import FOLD_ROUNDS, EdgeIndex, Versions
from weft.operators.ordering import with_position
from weft.session import carry_folder, materialize, materialize_observed, release


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


class NoConvergence(RuntimeError):
    """Raised when an iterative algorithm reaches its round limit unfinished."""


# ---------------------------------------------------------------------------
# PageRank
# ---------------------------------------------------------------------------


def transition_edges(edges: DataFrame) -> EdgeIndex:
    """``src, dst, w`` with ``w = 1 / out-degree(src)``, to be looked up by ``src``.

    Parallel edges and loops each count; edge attributes are ignored.
    """
    deg = materialize(edges.groupBy("src").agg(F.count(F.lit(1)).alias("_deg")), "degrees")
    w = edges.select("src", "dst").join(deg, "src").select("src", "dst", (1.0 / F.col("_deg")).alias("w"))
    return EdgeIndex(w, "src", deg)


def _send(frontier: DataFrame, w: EdgeIndex, value: str) -> DataFrame:
    """``id, s``: the sum over in-edges of ``value / out-degree`` from the frontier."""
    msgs = w.meet(frontier).select(F.col("dst").alias("id"), (F.col(value) * F.col("w")).alias("m"))
    return msgs.groupBy("id").agg(F.sum("m").alias("s"))


def pagerank(vertices: DataFrame, edges: DataFrame, tol: float = 0.001, reset: float = 0.15,
             max_iter: int | None = None) -> DataFrame:
    """``id, rank``: tolerance-driven, unnormalised PageRank.

    Every vertex starts with ``rank = delta = reset``.  Each round, vertices that
    received messages in the previous round (all, in the first) and have
    ``delta > tol`` send ``delta / outdeg`` along each out-edge; a recipient sets
    ``delta = (1 - reset) * sum`` and adds it to its rank.  The loop ends when
    nothing is sent.  Rank that reaches a vertex without out-edges stays there.

    Only the frontier moves each round; each round's recipients are kept, and the
    rank is ``reset`` plus the sum of a vertex's deltas over all rounds.  Every
    :data:`FOLD_ROUNDS` rounds the kept rounds are summed into one table and
    their folders deleted, so storage does not grow with the round count.
    """
    if tol < 0 or not 0 <= reset < 1:
        raise ValueError("need tol >= 0 and 0 <= reset < 1")
    w = transition_edges(edges)
    frontier = vertices.select("id", F.lit(reset).alias("delta")).where(F.col("delta") > tol)
    senders = 0 if reset <= tol else 1
    rounds: list[DataFrame] = []
    i = 0
    while senders > 0:
        if max_iter is not None and i >= max_iter:
            raise NoConvergence(f"pagerank did not converge in {max_iter} rounds")
        recv = _send(frontier, w, "delta").select("id", ((1 - reset) * F.col("s")).alias("delta"))
        recv, seen = materialize_observed(recv, senders=F.count_if(F.col("delta") > tol))
        senders = seen["senders"]
        rounds.append(recv)
        if len(rounds) > FOLD_ROUNDS:
            # Sum the older rounds into one table; the newest is still the frontier.
            folded = materialize(_union_all(rounds[:-1]).groupBy("id").agg(F.sum("delta").alias("delta")), "gains")
            release(*rounds[:-1])
            rounds = [folded, recv]
        frontier = recv.where(F.col("delta") > tol)
        i += 1
    w.close()
    ranks = vertices.select("id")
    if rounds:
        gained = _union_all(rounds).groupBy("id").agg(F.sum("delta").alias("_gain"))
        ranks = ranks.join(gained.hint("merge"), "id", "left")
    else:
        ranks = ranks.withColumn("_gain", F.lit(None).cast("double"))
    return ranks.select("id", (F.lit(reset) + F.coalesce("_gain", F.lit(0.0))).alias("rank"))


def personalized_pagerank(vertices: DataFrame, edges: DataFrame, source: int, tol: float = 0.001,
                          reset: float = 0.15, accumulate: bool = False,
                          max_iter: int | None = None) -> DataFrame:
    """``id, rank``: PageRank seeded at ``source``.

    The source starts with ``rank = delta = reset``, every other vertex with 0.
    Senders are the previous round's recipients with ``delta > tol``.  With
    ``S = (1 - reset) * sum`` of its messages, the source adds ``S`` to its rank.
    Any other recipient *replaces* its rank with ``S`` and its delta is the new
    rank minus the old one (possibly negative) — unless ``accumulate`` is set, in
    which case it adds ``S`` like the source (the textbook recurrence).
    Vertices never reached have rank 0.
    """
    if tol < 0 or not 0 <= reset < 1:
        raise ValueError("need tol >= 0 and 0 <= reset < 1")
    spark = vertices.sparkSession
    w = transition_edges(edges)
    start = spark.createDataFrame([(source, reset)], "id long, value double")
    ranks = Versions(start)
    frontier = start.select("id", F.col("value").alias("delta"))
    senders = 0 if reset <= tol else 1
    i = 0
    while senders > 0:
        if max_iter is not None and i >= max_iter:
            raise NoConvergence(f"personalized pagerank did not converge in {max_iter} rounds")
        recv = _send(frontier, w, "delta").select("id", ((1 - reset) * F.col("s")).alias("S"))
        old = F.coalesce("value", F.lit(0.0))
        adds = F.lit(True) if accumulate else (F.col("id") == F.lit(source))
        upd = recv.join(ranks.current(), "id", "left").select(
            "id",
            F.when(adds, old + F.col("S")).otherwise(F.col("S")).alias("value"),
            F.when(adds, F.col("S")).otherwise(F.col("S") - old).alias("delta"),
        )
        upd, seen = materialize_observed(upd, senders=F.count_if(F.col("delta") > tol))
        senders = seen["senders"]
        ranks.put(upd)
        frontier = upd.where(F.col("delta") > tol).select("id", "delta")
        i += 1
    w.close()
    return vertices.select("id").join(ranks.close(), "id", "left").select("id", F.coalesce("value", F.lit(0.0)).alias("rank"))


# ---------------------------------------------------------------------------
# General propagation
# ---------------------------------------------------------------------------


def propagate(
    vertices: DataFrame,
    edges: DataFrame,
    value: str,
    initial_msg: Column,
    update: Callable[[Column, Column], Column],
    merge: Callable[[Column], Column],
    to_dst: Callable[[Column, Column], Column] | None = None,
    to_src: Callable[[Column, Column], Column] | None = None,
    active_direction: str = "either",
    max_iter: int | None = None,
) -> DataFrame:
    """``id, value``: vertex values after propagating messages until none is sent.

    The vertex-centric loop as DataFrame jobs.  First every vertex's ``value``
    becomes ``update(value, initial_msg)``.  Then, each round, messages are
    computed for every edge: ``to_dst(src_value, dst_value)`` goes to the
    target and ``to_src(src_value, dst_value)`` to the source; the functions
    may also use the edge's columns, and a null message is not sent.  Each
    receiver merges its messages with ``merge`` (an aggregate such as
    ``F.min``) and sets ``value = update(value, merged)``.  From the second
    round on, only edges touching a vertex updated in the round before may
    send: at its source (``'out'``), its target (``'in'``), either end
    (``'either'``) or both ends (``'both'``).  The loop ends when no message
    is sent; if messages are still due after ``max_iter`` rounds, it raises
    :class:`NoConvergence`.

    The edges are kept by source, and for ``'in'`` and ``'either'`` by target as
    well.  A round looks up only the edges of the vertices that may send, and
    writes only the values that were updated.
    """
    if active_direction not in ("either", "out", "in", "both"):
        raise ValueError("active_direction must be 'either', 'out', 'in' or 'both'")
    if to_dst is None and to_src is None:
        raise ValueError("give to_dst, to_src or both")
    by_src = EdgeIndex(edges, "src")
    by_dst = EdgeIndex(edges, "dst") if active_direction in ("in", "either") else None
    values = Versions(vertices.select("id", update(F.col(value), initial_msg).alias("value")))
    active: DataFrame | None = None
    i = 0
    while True:
        current = values.current()
        src_known = lambda df: df.select("id", F.col("value").alias("_sv"))
        other_dst = current.select(F.col("id").alias("dst"), F.col("value").alias("_dv"))
        other_src = current.select(F.col("id").alias("src"), F.col("value").alias("_sv"))
        if active is None:
            touched = [by_src.meet(src_known(current)).join(other_dst, "dst")]
        elif active_direction == "both":
            touched = [by_src.meet(src_known(active)).join(active.select(F.col("id").alias("dst"), F.col("value").alias("_dv")), "dst")]
        else:
            touched = []
            if active_direction != "in":
                touched.append(by_src.meet(src_known(active)).join(other_dst, "dst"))
            if active_direction != "out":
                at_dst = by_dst.meet(active.select("id", F.col("value").alias("_dv")))
                if active_direction == "either":  # edges with an active source are there already
                    at_dst = at_dst.join(active.select(F.col("id").alias("src")), "src", "left_anti")
                touched.append(at_dst.join(other_src, "src"))
        t = _union_all(touched)
        parts = []
        if to_dst is not None:
            parts.append(t.select(F.col("dst").alias("id"), F.col("_dv").alias("_old"), to_dst(F.col("_sv"), F.col("_dv")).alias("_m")))
        if to_src is not None:
            parts.append(t.select(F.col("src").alias("id"), F.col("_sv").alias("_old"), to_src(F.col("_sv"), F.col("_dv")).alias("_m")))
        merged = _union_all(parts).where(F.col("_m").isNotNull()).groupBy("id").agg(
            merge(F.col("_m")).alias("_m"), F.first("_old").alias("_old"))
        updated, seen = materialize_observed(merged.select("id", update(F.col("_old"), F.col("_m")).alias("value")), rows=F.count(F.lit(1)))
        if not seen["rows"]:
            release(updated)
            break
        if max_iter is not None and i >= max_iter:
            raise NoConvergence(f"messages are still sent after {max_iter} rounds")
        values.put(updated)
        active = updated
        i += 1
    by_src.close()
    if by_dst is not None:
        by_dst.close()
    return values.close()


# ---------------------------------------------------------------------------
# Shortest paths and reachable maxima
# ---------------------------------------------------------------------------


def shortest_paths(vertices: DataFrame, edges: DataFrame, source: int, weight: str = "weight",
                   bucket: float | None = None, max_iter: int | None = None) -> DataFrame:
    """``id, distance``: least total weight of a directed path from ``source``.

    Edges with a null weight are unusable; weights must not be negative.  The
    source has distance 0 and unreachable vertices +Infinity.

    Distances are settled in buckets of width ``bucket`` (by default the largest
    weight), the nearest first, so far vertices seldom pass on a distance that
    a shorter path replaces later.  A round writes only the distances that
    improved.
    """
    usable = edges.where(F.col(weight).isNotNull()).select("src", "dst", F.col(weight).cast("double").alias("_w"))
    index = EdgeIndex(usable, "src")
    if bucket is None:
        bucket = index.edges.agg(F.max("_w")).first()[0]
    width = bucket or 1.0
    start = vertices.sparkSession.createDataFrame([(source, 0.0)], "id long, value double")
    best, frontier, limit, i = Versions(start), start, width, 0
    while True:
        if max_iter is not None and i >= max_iter:
            raise NoConvergence(f"distances did not settle in {max_iter} rounds")
        found = index.meet(frontier).groupBy(F.col("dst").alias("id")).agg(F.min(F.col("value") + F.col("_w")).alias("value"))
        known = best.every().select(F.col("id").alias("_id"), F.col("value").alias("_known"))
        improved, seen = materialize_observed(
            found.join(known, (F.col("id") == F.col("_id")) & (F.col("_known") <= F.col("value")), "left_anti"),
            rows=F.count(F.lit(1)), near=F.count_if(F.col("value") < limit))
        if seen["rows"]:
            best.put(improved)
        else:
            release(improved)
        i += 1
        if seen["near"]:
            frontier = improved.where(F.col("value") < limit)
            continue
        nearest = best.every().where(F.col("value") >= limit).agg(F.min("value")).first()[0]
        if nearest is None:
            break
        frontier = best.current().where(F.col("value").between(limit, nearest + width) & (F.col("value") < nearest + width))
        limit = nearest + width
    index.close()
    out = vertices.select("id").join(best.close(), "id", "left")
    return out.select("id", F.coalesce("value", F.lit(float("inf"))).alias("distance"))


def max_reachable(vertices: DataFrame, edges: DataFrame, value: str, max_iter: int | None = None) -> DataFrame:
    """``id, best``: the largest non-null ``value`` among vertices reaching each vertex.

    A vertex reaches itself.  ``best`` is null when no vertex reaching it has a
    value.  Vertices are renumbered by descending value (nulls last, then id),
    so the best value reaching a vertex is that of the smallest number reaching
    it, which :func:`min_label_reach` finds with label jumping in few rounds,
    also along long paths.
    """
    ranked = with_position(vertices.select("id", F.col(value).alias("_v")),
                           [F.desc_nulls_last("_v"), F.asc("id")], name="_r")
    ranked = materialize(ranked, "ranked")
    to_rank = ranked.select("id", "_r")
    e = (edges.select("src", "dst")
         .join(to_rank.select(F.col("id").alias("src"), F.col("_r").alias("_rs")), "src")
         .join(to_rank.select(F.col("id").alias("dst"), F.col("_r").alias("_rd")), "dst")
         .select(F.col("_rs").alias("src"), F.col("_rd").alias("dst")))
    labels = min_label_reach(ranked.select(F.col("_r").alias("id")), e, max_iter)
    own = labels.join(to_rank.select(F.col("_r").alias("id"), F.col("id").alias("vid")), "id")
    best = ranked.select(F.col("_r").alias("label"), F.col("_v").alias("best"))
    return own.join(best, "label").select(F.col("vid").alias("id"), "best")


# ---------------------------------------------------------------------------
# Components
# ---------------------------------------------------------------------------


def min_label_reach(ids: DataFrame, edges: DataFrame, max_iter: int | None = None) -> DataFrame:
    """``id, label``: the smallest id that reaches each vertex along ``edges``.

    Labels start as the vertex's own id.  Each round, vertices whose label
    changed pass it on, and every vertex takes the smallest it gets.  Then it
    jumps twice: it adopts the label of its label (an id that reaches its label
    reaches it too).  Jumping lets a label travel a growing distance per round,
    so long chains settle in a logarithmic number of rounds instead of one round
    per link.  Labels only decrease, so the loop stops when no label changed.
    The labels are never broadcast, as there is one for every vertex.
    """
    index = EdgeIndex(edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct(), "src")
    labels = materialize(ids.select("id", F.col("id").alias("label"), F.lit(True).alias("changed")))
    i = 0
    while True:
        if max_iter is not None and i >= max_iter:
            raise NoConvergence(f"labels did not settle in {max_iter} rounds")
        incoming = (index.meet(labels.where("changed").select("id", "label"))
                    .groupBy(F.col("dst").alias("id")).agg(F.min("label").alias("_in")))
        step = labels.join(incoming.hint("merge"), "id", "left").select(
            "id", F.col("label").alias("_old"), F.least("label", F.coalesce("_in", "label")).alias("label"))
        for _ in range(2):
            hop = step.select(F.col("id").alias("label"), F.col("label").alias("_hop"))
            step = step.join(hop.hint("merge"), "label", "left").select(
                "id", "_old", F.least("label", F.coalesce("_hop", "label")).alias("label"))
        step, seen = materialize_observed(step.select("id", "label", (F.col("label") < F.col("_old")).alias("changed")),
                                          changed=F.count_if("changed"))
        release(labels)
        labels = step
        i += 1
        if not seen["changed"]:
            index.close()
            return carry_folder(labels.select("id", "label"), labels)


def _undirected_pairs(edges: DataFrame) -> DataFrame:
    """``hi, lo`` with ``hi > lo``: each undirected non-loop edge once."""
    e = edges.where(F.col("src") != F.col("dst"))
    return e.select(F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo")).distinct()


def _both_ways(p: DataFrame) -> DataFrame:
    """``u, v``: every pair seen from either end."""
    return p.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        p.select(F.col("lo").alias("u"), F.col("hi").alias("v")))


def _large_star(p: DataFrame, least_nb: DataFrame) -> DataFrame:
    """Link every neighbour larger than a vertex to the smallest of its neighbourhood (``u, m``)."""
    out = _both_ways(p).where(F.col("v") > F.col("u")).join(least_nb.hint("merge"), "u").select(
        F.col("v").alias("hi"), F.least("u", "m").alias("lo"))
    return out.distinct()


def _small_star(p: DataFrame, least_lo: DataFrame) -> DataFrame:
    """Link a vertex and its smaller neighbours to the smallest of them (``hi, m``)."""
    moved = p.join(least_lo.select("hi", "m").hint("merge"), "hi").where(F.col("lo") != F.col("m")).select(
        F.col("lo").alias("hi"), F.col("m").alias("lo"))
    return moved.unionByName(least_lo.select("hi", F.col("m").alias("lo"))).distinct()


def connected_components(vertices: DataFrame, edges: DataFrame, max_iter: int | None = None) -> DataFrame:
    """``id, component``: the smallest id in each vertex's weakly connected component.

    Alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (SoCC 2014), on the
    undirected edge set until it is a forest of stars centred on the smallest
    id of each component: every ``hi`` then has one edge, and no ``lo`` is also
    a ``hi``.  That takes O(log^2 n) rounds, also on long paths.  Every step is
    a per-vertex minimum and a join back to the edges.  The minima are written
    before the join, so that adaptive execution can split a hub's edges over
    several tasks.  They are never broadcast: over all rounds, that would
    take the whole graph through the driver.
    """
    p = materialize(_undirected_pairs(edges))
    i = 0
    while True:
        least_nb = materialize(_both_ways(p).groupBy("u").agg(F.min("v").alias("m")), "minima")
        large = materialize(_large_star(p, least_nb))
        release(p, least_nb)
        least_lo = materialize(large.groupBy("hi").agg(F.min("lo").alias("m"), F.count(F.lit(1)).alias("n")), "minima")
        if least_lo.where("n > 1").isEmpty() and large.select(F.col("lo").alias("hi")).join(
                least_lo.select("hi").hint("merge"), "hi", "left_semi").isEmpty():
            release(least_lo)
            break
        if max_iter is not None and i >= max_iter:
            raise NoConvergence(f"components not found in {max_iter} rounds")
        p = materialize(_small_star(large, least_lo))
        release(large, least_lo)
        i += 1
    labels = vertices.select("id").join(large.select(F.col("hi").alias("id"), F.col("lo").alias("_c")).hint("merge"), "id", "left")
    return labels.select("id", F.coalesce("_c", "id").alias("component"))


def _without_ends(edges: DataFrame, least_share: float = 0.1) -> tuple[DataFrame, int]:
    """``edges, n``: without edges from a vertex that none enters, or to one that none leaves.

    Those lie on no cycle.  Dropping them lays open new ends, so this goes on as
    long as it removes more than ``least_share`` of the edges.
    """
    n = None
    while True:
        entered, left = edges.select(F.col("dst").alias("src")).distinct(), edges.select(F.col("src").alias("dst")).distinct()
        fewer, seen = materialize_observed(edges.join(entered, "src", "left_semi").join(left, "dst", "left_semi").select("src", "dst"),
                                           "cycle-edges", rows=F.count(F.lit(1)))
        release(edges)
        edges, before, n = fewer, n, seen["rows"]
        if not n or (before is not None and n > (1 - least_share) * before):
            return edges, n


def strongly_connected_components(vertices: DataFrame, edges: DataFrame,
                                  max_iter: int | None = None) -> DataFrame:
    """``id, component``: the smallest id in each vertex's strongly connected component.

    Only edges that may lie on a cycle are followed, and every pass leaves fewer
    of them.  It drops edges at the ends of paths, then computes, per vertex,
    ``f`` = the smallest id reaching it and ``b`` = the smallest id it reaches
    (:func:`min_label_reach` forwards and backwards).  When ``f == b`` the vertex
    and ``f`` reach each other, and ``f`` is the smallest id of their strong
    component: the vertex is settled with label ``f``.  Members of one strong
    component always agree on ``(f, b)``, so only edges between unsettled
    vertices that agree go on to the next pass.  Where all vertices of a
    connected piece agree, ``f == b``, so every pass settles or splits every
    piece.  A vertex that is never settled is its own component.
    """
    e = materialize(edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct(), "cycle-edges")
    settled: list[DataFrame] = []
    passes = 0
    while True:
        e, n = _without_ends(e)
        if not n:
            break
        passes += 1
        if max_iter is not None and passes > max_iter:
            raise NoConvergence(f"strong components not found in {max_iter} passes")
        ids = e.select(F.col("src").alias("id")).unionByName(e.select(F.col("dst").alias("id"))).distinct()
        forward = min_label_reach(ids, e)
        backward = min_label_reach(ids, e.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        both = materialize(forward.withColumnRenamed("label", "f").join(backward.withColumnRenamed("label", "b").hint("merge"), "id"), "reach")
        release(forward, backward)
        settled.append(materialize(both.where("f = b").select("id", F.col("f").alias("component")), "settled"))
        open_ = both.where("f != b")
        at = lambda end: open_.select(F.col("id").alias(end), F.struct("f", "b").alias(f"_{end}")).hint("merge")
        inside = materialize(e.join(at("src"), "src").join(at("dst"), "dst").where(F.col("_src") == F.col("_dst")).select("src", "dst"),
                             "cycle-edges")
        release(e, both)
        e = inside
    release(e)
    if not settled:
        return vertices.select("id", F.col("id").alias("component"))
    labels = vertices.select("id").join(_union_all(settled).hint("merge"), "id", "left")
    return labels.select("id", F.coalesce("component", "id").alias("component"))


# ---------------------------------------------------------------------------
# Triangles
# ---------------------------------------------------------------------------


def oriented_simple_edges(edges: DataFrame) -> DataFrame:
    """``src, dst`` of the simple undirected graph, pointed from lower to higher rank.

    A vertex's rank is ``(degree, id)``.  Pointing every edge towards the higher
    rank bounds each vertex's out-degree by ``sqrt(2m)``: a hub keeps its many
    edges as in-edges, so the wedge join below never expands a hub's
    neighbourhood into pairs.
    """
    simple = edges.where(F.col("src") != F.col("dst")).select(
        F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()
    simple = materialize(simple)
    deg = simple.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("d"))
    da = deg.select(F.col("id").alias("a"), F.col("d").alias("da"))
    db = deg.select(F.col("id").alias("b"), F.col("d").alias("db"))
    ranked = simple.join(da, "a").join(db, "b")
    a_first = (F.col("da") < F.col("db")) | ((F.col("da") == F.col("db")) & (F.col("a") < F.col("b")))
    oriented = ranked.select(
        F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("src"),
        F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("dst"),
    )
    return materialize(oriented)


def triangles(edges: DataFrame) -> DataFrame:
    """``a, b, c``: every triangle of the simple undirected graph, once.

    Loops, direction and repeated edges are ignored.  ``a`` is the corner with
    the lowest ``(degree, id)``, and ``b < c``.  Only the edges that leave ``a``
    for higher-ranked vertices are paired, and a hub has few of those.
    """
    o = oriented_simple_edges(edges)
    first = o.select(F.col("src").alias("a"), F.col("dst").alias("b"))
    second = o.select(F.col("src").alias("a2"), F.col("dst").alias("c"))
    wedges = first.join(second, (F.col("a") == F.col("a2")) & (F.col("b") < F.col("c")))
    closing = o.select(F.least("src", "dst").alias("b"), F.greatest("src", "dst").alias("c"))
    return wedges.join(closing, ["b", "c"], "left_semi").select("a", "b", "c")


def triangle_counts(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``id, triangles``: triangles through each vertex, 0 included."""
    tri = triangles(edges)
    per = tri.select(F.explode(F.array("a", "b", "c")).alias("id")).groupBy("id").agg(
        F.count(F.lit(1)).alias("triangles"))
    out = vertices.select("id").join(per, "id", "left")
    return out.select("id", F.coalesce("triangles", F.lit(0)).cast("long").alias("triangles"))


def triangle_total(edges: DataFrame) -> DataFrame:
    """One row: ``triangles``, the number of triangles of the simple undirected graph."""
    return triangles(edges).agg(F.count(F.lit(1)).cast("long").alias("triangles"))


def clustering_coefficients(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``id, degree, coefficient``: local clustering in the simple undirected graph.

    ``coefficient = triangles / (d (d - 1) / 2)`` for ``d`` distinct neighbours;
    null when ``d < 2``.
    """
    simple = edges.where(F.col("src") != F.col("dst")).select(
        F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()
    deg = simple.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(
        F.count(F.lit(1)).alias("degree"))
    tri = triangle_counts(vertices, edges)
    out = tri.join(deg, "id", "left").select("id", F.coalesce("degree", F.lit(0)).cast("long").alias("degree"),
                                             "triangles")
    d = F.col("degree")
    coeff = F.when(d >= 2, F.col("triangles") / (d * (d - 1) / 2.0))
    return out.select("id", "degree", coeff.alias("coefficient"))


# ---------------------------------------------------------------------------
# Cores
# ---------------------------------------------------------------------------


# Neighbours that one task looks at while it settles a block of vertices.
BLOCK_NEIGHBOURS = 1_000_000


def _settler() -> Callable[[pa.Table], pa.Table]:
    """What settles a block of vertices: ``id, value, deg`` of those that fall in it.

    The block has a row per neighbour: ``id, value, deg, dst, near``.  Each
    vertex falls to the largest ``k`` for which ``k`` neighbours have ``k`` or
    more, until none in the block can fall by another's fall.  (A function of
    its own, so that executors need only NumPy and Arrow to run it.)
    """

    def settle(block: pa.Table) -> pa.Table:
        order = np.argsort(block.column("id").to_numpy(), kind="stable")
        id_, start, deg, dst, near = (block.column(c).to_numpy()[order] for c in ("id", "value", "deg", "dst", "near"))
        ids, first, count = np.unique(id_, return_index=True, return_counts=True)
        start, deg = start[first], deg[first]
        value, at = start.copy(), np.minimum(np.searchsorted(ids, dst), len(ids) - 1)
        inside = ids[at] == dst
        due = np.arange(len(ids))
        while len(due):
            size = count[due]
            begin, owner = np.cumsum(size) - size, np.repeat(np.arange(len(due)), size)
            place = np.arange(len(owner)) - begin[owner]
            rows = first[due][owner] + place
            support = np.minimum(np.where(inside[rows], value[at[rows]], near[rows]), value[due][owner])
            support = support[np.lexsort((-support, owner))]
            reached = np.maximum.reduceat(np.minimum(support, place + 1), begin)
            fell, value[due] = reached < value[due], reached
            told = fell[owner] & inside[rows]
            due = np.unique(at[rows[told]][value[at[rows[told]]] > reached[owner[told]]])
        fell = value < start
        return pa.table({"id": ids[fell], "value": value[fell], "deg": deg[fell]})

    return settle


def core_numbers(vertices: DataFrame, edges: DataFrame, max_iter: int | None = None) -> DataFrame:
    """``id, neighbors, core``: each vertex's distinct neighbours, and the deepest k-core it belongs to.

    Loops, direction and repeated edges are ignored.  A vertex's value starts as
    its degree and falls to the largest ``k`` for which ``k`` neighbours have a
    value of ``k`` or more, until no value changes; what is left is the core
    number (Montresor et al., "Distributed k-Core Decomposition", 2011).

    One fall sets off the next, often hundreds in a row.  So a round doesn't
    take one step: it deals the vertices that may fall into blocks, and each
    block goes on until it is at rest.  The order of the falls doesn't matter,
    as a value never falls below the core number.  A vertex may fall only if a
    neighbour fell below it.
    """
    pairs = edges.where(F.col("src") != F.col("dst")).select("src", "dst")
    ways = materialize(pairs.unionByName(pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct(), "neighbours")
    degrees = materialize(ways.groupBy("src").agg(F.count(F.lit(1)).alias("_deg")), "degrees")
    index = EdgeIndex(ways, "src", degrees)
    known = lambda core, deg: F.struct(F.col(core).alias("core"), F.col(deg).alias("deg")).alias("value")
    values = Versions(degrees.select(F.col("src").alias("id"), known("_deg", "_deg")))
    plain = lambda: values.current().select("id", F.col("value.core").alias("value"), F.col("value.deg").alias("deg"))
    due, seen = materialize_observed(plain(), "due", near=F.sum("deg"))
    least_blocks = vertices.sparkSession.sparkContext.defaultParallelism  # at first all vertices are due
    i = 0
    while seen["near"]:
        blocks = max(least_blocks, math.ceil(seen["near"] / BLOCK_NEIGHBOURS))
        near = index.meet(due).join(plain().select(F.col("id").alias("dst"), F.col("value").alias("near")).hint("merge"), "dst")
        fallen = (near.select(F.col("src").alias("id"), "value", "deg", "dst", "near", F.pmod(F.xxhash64("src"), F.lit(blocks)).alias("block"))
                  .groupBy("block").applyInArrow(_settler(), "id long, value long, deg long"))
        fallen, fell = materialize_observed(fallen.select("id", known("value", "deg")), "fallen", rows=F.count(F.lit(1)))
        release(due)
        if not fell["rows"]:
            release(fallen)
            break
        if max_iter is not None and i >= max_iter:
            raise NoConvergence(f"core numbers did not settle in {max_iter} rounds")
        values.put(fallen)
        i += 1
        told = (index.meet(fallen.select("id", F.col("value.core").alias("_low"))).groupBy(F.col("dst").alias("id"))
                .agg(F.min("_low").alias("_low")))
        due, seen = materialize_observed(
            plain().join(told.hint("merge"), "id").where("_low < value").select("id", "value", "deg"), "due", near=F.sum("deg"))
        least_blocks = 1
    index.close()
    release(ways)
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    return (vertices.select("id").join(values.close(), "id", "left")
            .select("id", zero("value.deg").alias("neighbors"), zero("value.core").alias("core")))
