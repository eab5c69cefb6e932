"""How far apart the vertices of a graph lie, measured from many sources at once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from weft.operators.frontier import EdgeIndex, Versions
from weft.session import carry_folder, materialize, materialize_observed, release

WORD_BITS = 64


def effective_diameter(components: DataFrame, edges: DataFrame, share: float = 0.9, words: int = 16) -> int:
    """The smallest ``d`` such that ``share`` of all connected pairs of vertices lie at most ``d`` edges apart.

    ``components`` are ``id, component`` of all vertices.  Direction, loops and
    repeated edges don't matter.  Without any connected pair it is 0.

    Distances are counted from ``64 * words`` sources, chosen by the hash of
    their ids: exact for graphs with no more vertices than that, an estimate
    beyond.  With 1,024 sources the share that lies within a distance is off by
    less than 0.02 in nearly all cases, as its standard error is at most 0.016
    and usually below 0.006.

    Every vertex holds one bit for each source that has reached it.  A round
    sends on only the bits that are new, and merges them before the shuffle, so
    all searches together cost as many rounds as one.
    """
    bits = [f"b{i}" for i in range(words)]
    first = components.orderBy(F.xxhash64("id"), "id").limit(WORD_BITS * words)
    place = F.row_number().over(Window.orderBy("id")) - 1  # over the sources only
    sources = materialize(first.withColumn("_at", place), "sources")
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("_n"))
    pairs = sources.join(sizes, "component").agg(F.sum(F.col("_n") - 1)).first()[0] or 0
    if not pairs:
        release(sources)
        return 0

    own = lambda i: F.when(F.floor(F.col("_at") / WORD_BITS) == i, F.expr(f"shiftleft(1L, cast(_at % {WORD_BITS} as int))")).otherwise(F.lit(0).cast("long"))
    mask = lambda word: F.struct(*[word(i, b).cast("long").alias(b) for i, b in enumerate(bits)])
    fresh = materialize(sources.select("id", mask(lambda i, b: own(i)).alias("value")), "reached")
    release(sources)
    seen = Versions(fresh)
    start = fresh
    ways = edges.where("src != dst").select("src", "dst")
    index = EdgeIndex(ways.unionByName(ways.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct())
    frontier, within, distance = fresh.select("id", F.col("value").alias("new")), 0, 0
    count: Column = reduce(lambda a, b: a + b, [F.bit_count(F.col(f"new.{b}")) for b in bits])
    while within < share * pairs:
        distance += 1
        arriving = index.meet(frontier).groupBy(F.col("dst").alias("id")).agg(*[F.bit_or(f"new.{b}").alias(b) for b in bits])
        before = lambda b: F.coalesce(F.col(f"value.{b}"), F.lit(0).cast("long"))
        reached = arriving.join(seen.current(), "id", "left").select(
            "id", mask(lambda i, b: before(b).bitwiseOR(F.col(b))).alias("value"),
            mask(lambda i, b: F.col(b).bitwiseAND(F.bitwise_not(before(b)))).alias("new"))
        fresh, counted = materialize_observed(reached.where(count > 0), "reached", pairs=F.sum(count))
        if not counted["pairs"]:
            raise ValueError("the components don't belong to these edges: some of their vertices can't be reached")
        within += counted["pairs"]
        seen.put(fresh)
        frontier = carry_folder(fresh.select("id", "new"), fresh)
    index.close()
    release(start, seen.close())
    return distance
