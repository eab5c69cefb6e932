"""Running totals of one table as of the times in another."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weft.session import materialize


def totals_as_of(rows: DataFrame, changes: DataFrame, partitions: int | None = None) -> DataFrame:
    """``rows`` with ``changes, total``: how many changes their key had by their time, and their sum.

    Both inputs have the columns ``key`` and ``at``; ``changes`` has an
    ``amount`` too, of which rows with a null count for nothing.  A change at the
    very time of a row counts.  Rows with a null key have no changes.

    Both are put into one order by key and time and cut into ranges, so a key
    with very many rows spans several tasks.  Each range sums on its own; what a
    key had in earlier ranges is then added.  Only the keys that reach over the
    edge of a range, at most one for each edge, need that.
    """
    amount = F.col("amount").cast("decimal(28,6)")
    events = rows.withColumn("_change", F.lit(0)).withColumn("_amount", F.lit(0).cast("decimal(28,6)")).unionByName(
        changes.where("amount is not null and key is not null").select("key", "at", F.lit(1).alias("_change"), amount.alias("_amount")),
        allowMissingColumns=True)
    order = ["key", "at", F.desc("_change")]
    ranged = events.repartitionByRange(partitions, *order) if partitions else events.repartitionByRange(*order)
    # Written once, so that the sampled bounds of the ranges are fixed.
    ranged = materialize(ranged.withColumn("_range", F.spark_partition_id()), "ranges")
    sums = [F.sum("_change").alias("_n"), F.sum("_amount").alias("_sum")]
    per_range = ranged.groupBy("_range", "key").agg(*sums)
    spans = ranged.groupBy("_range").agg(F.min("key").alias("_first"), F.max("key").alias("_last"))
    edge_keys = spans.select(F.explode(F.array("_first", "_last")).alias("key")).distinct()
    earlier = Window.partitionBy("key").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_range.join(edge_keys, "key", "left_semi").select(
        "_range", "key", F.sum("_n").over(earlier).alias("_before"), F.sum("_sum").over(earlier).alias("_sum_before")).where("_before > 0")
    so_far = Window.partitionBy("_range", "key").orderBy("at", F.desc("_change"))
    known = ranged.select("*", F.sum("_change").over(so_far).alias("_n"), F.sum("_amount").over(so_far).alias("_sum")).where("_change = 0")
    out = known.join(carried, ["_range", "key"], "left")
    return out.select(*rows.columns, (F.col("_n") + F.coalesce("_before", F.lit(0))).alias("changes"),
                      (F.col("_sum") + F.coalesce("_sum_before", F.lit(0))).alias("total"))
