"""Random graph generation as a distributed DataFrame job.

Every random number is a hash of ``(seed, vertex id, draw index, purpose)``, so
a vertex's out-degree and targets depend only on the seed and the vertex id, not
on partitioning, task order or retries: a lost executor recomputes exactly the
rows it lost.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.operators.graph import Graph

# Draws of the out-degree tried per vertex in one pass; vertices whose draws all
# fall at or above ``n`` are drawn again with the next indices.
DRAWS_PER_PASS = 16


def hashed_uniform(seed: int, *parts: Column) -> Column:
    """A uniform double in ``(0, 1)`` from a 64-bit hash of ``seed`` and ``parts``."""
    h = F.xxhash64(F.lit(seed), *parts)
    # Keep 53 bits; +0.5 keeps the value away from 0 so log() is finite.
    return (F.shiftrightunsigned(h, 11).cast("double") + 0.5) / F.lit(float(2**53))


def _normal(seed: int, vid: Column, draw: Column) -> Column:
    """A standard normal by Box-Muller from two hashed uniforms."""
    u1 = hashed_uniform(seed, vid, draw, F.lit(1))
    u2 = hashed_uniform(seed, vid, draw, F.lit(2))
    return F.sqrt(-2.0 * F.log(u1)) * F.cos(2.0 * math.pi * u2)


def lognormal_out_degrees(spark: SparkSession, n: int, mu: float = 4.0, sigma: float = 1.3,
                          seed: int = 0) -> DataFrame:
    """``id, degree`` for ids ``0..n-1``: ``floor(exp(mu + sigma * z))`` drawn below ``n``.

    A draw at or above ``n`` is rejected and drawn again, so the degree follows
    the log-normal distribution truncated to ``[0, n)``.  The draws run in
    passes of :data:`DRAWS_PER_PASS`; each later pass only touches the vertices
    still without a degree, which are few.
    """
    if n <= 0:
        raise ValueError("n must be positive")
    pending = spark.range(n).select("id")
    done: DataFrame | None = None
    first = 0
    while True:
        draws = F.transform(
            F.sequence(F.lit(first), F.lit(first + DRAWS_PER_PASS - 1)),
            lambda k: F.floor(F.exp(F.lit(mu) + F.lit(sigma) * _normal(seed, F.col("id"), k))),
        )
        below = F.filter(draws, lambda d: d < F.lit(n))
        drawn = pending.select("id", F.get(below, 0).cast("long").alias("degree"))
        got = drawn.where(F.col("degree").isNotNull())
        done = got if done is None else done.unionByName(got)
        pending = drawn.where(F.col("degree").isNull()).select("id")
        first += DRAWS_PER_PASS
        if pending.isEmpty():
            return done


def lognormal_graph(spark: SparkSession, n: int, mu: float = 4.0, sigma: float = 1.3, seed: int = 0) -> Graph:
    """A directed graph on ids ``0..n-1`` with log-normal out-degrees.

    Vertices are ``id, degree`` (the drawn out-degree).  Each vertex gets
    ``degree`` edges ``src, dst, attr`` with uniform targets and ``attr = 1``;
    loops and parallel edges may occur.  The edges of one vertex come from one
    ``explode`` in the task that holds the vertex, so nothing is shuffled.
    """
    vertices = lognormal_out_degrees(spark, n, mu, sigma, seed)
    slots = vertices.where(F.col("degree") > 0).select(
        F.col("id").alias("src"), F.explode(F.sequence(F.lit(1), F.col("degree"))).alias("k"))
    target = F.floor(hashed_uniform(seed, F.col("src"), F.col("k"), F.lit(3)) * F.lit(n)).cast("long")
    edges = slots.select("src", F.least(target, F.lit(n - 1)).alias("dst"), F.lit(1).alias("attr"))
    return Graph(vertices, edges)
