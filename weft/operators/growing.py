"""Connected components of a graph that grows: new edges change only what they join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.operators.algorithms import connected_components
from weft.session import materialize, release


def joined_components(components: DataFrame, edges: DataFrame) -> DataFrame:
    """``id, component`` of every vertex that is new or gets a lower label when ``edges`` are added.

    ``components`` has the same columns, for all vertices so far: the smallest
    id in each one's component.  Direction, loops and repeated edges don't
    matter.  Only the labels that the new edges join are compared, as a small
    graph of their own, so the loop's work follows the new edges and not the
    graph.  The result is written once.  No table is broadcast, as many new
    edges join many labels.
    """
    ends = materialize(
        edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct().join(components.hint("merge"), "id", "left")
        .select("id", F.coalesce("component", "id").alias("label"), F.col("component").isNull().alias("is_new")), "ends")
    at = lambda end: ends.select(F.col("id").alias(end), F.col("label").alias(f"_{end}")).hint("merge")
    joins = materialize(edges.select("src", "dst").join(at("src"), "src").join(at("dst"), "dst").where("_src != _dst")
                        .select(F.col("_src").alias("src"), F.col("_dst").alias("dst")).distinct(), "joins")
    labels = joins.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    lower = materialize(connected_components(labels, joins).where("id != component")
                        .select(F.col("id").alias("label"), F.col("component").alias("_lower")), "lower-labels")
    moved = components.select("id", F.col("component").alias("label")).join(lower.hint("merge"), "label").select("id", F.col("_lower").alias("component"))
    fresh = ends.where("is_new").join(lower.hint("merge"), "label", "left").select("id", F.coalesce("_lower", "label").alias("component"))
    changed = materialize(moved.unionByName(fresh), "components")
    release(ends, joins, lower)
    return changed


def component_history(edges: DataFrame, period: str) -> DataFrame:
    """``<period>, vertices, components, largest`` of the graph at the end of every period that brings edges.

    ``edges`` are ``src, dst`` and the period in which each was added.  Each
    period starts from the components of the one before.  The driver keeps one
    row per period.
    """
    spark = edges.sparkSession
    # Sorted by period, so that each period reads only its own part of the files.
    dated = materialize(edges.select(period, "src", "dst").repartitionByRange(period, "src", "dst").sortWithinPartitions(period), "dated-edges")
    known = spark.createDataFrame([], "id long, component long")
    rows = []
    for (now,) in dated.select(period).distinct().orderBy(period).collect():
        changed = joined_components(known, dated.where(F.col(period) == F.lit(now)))
        same = known.join(changed.select("id").hint("merge"), "id", "left_anti")
        after = materialize(same.unionByName(changed), "components")
        release(known, changed)
        known = after
        sizes = known.groupBy("component").agg(F.count(F.lit(1)).alias("n"))
        rows.append((now, *sizes.agg(F.sum("n"), F.count("n"), F.max("n")).first()))
    release(dated, known)
    kind = dated.schema[period].dataType.simpleString()
    return spark.createDataFrame(rows, f"`{period}` {kind}, vertices long, components long, largest long")
