"""A key that holds most rows is spread over several tasks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from weft.operators import graph as G
from weft.operators import ordering

SPLIT = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
}


@pytest.fixture()
def splitting(spark):
    """Settings under which a few thousand rows count as a skewed partition."""
    before = {key: spark.conf.get(key, None) for key in SPLIT}
    for key, value in SPLIT.items():
        spark.conf.set(key, value)
    yield spark
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _skewed_joins(df) -> int:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().count("skew=true")


def _hot(spark):
    """Forty thousand rows, three quarters of them with one key, dealt over eight files' worth of tasks."""
    n = F.col("id")
    return spark.range(0, 40_000, 1, 8).select(
        F.when(n % 4 > 0, 1).otherwise(n).alias("k"), F.md5(n.cast("string")).alias("value"))


def test_group_positions_split_a_hot_group(splitting):
    ranked = ordering.with_group_position(_hot(splitting), "k", [F.col("value")], partitions=8)
    assert _skewed_joins(ranked) >= 1
    assert ranked.where("k = 1").agg(F.max("position"), F.countDistinct("position")).first()[:] == (30_000, 30_000)


def test_transition_weights_split_a_hub(splitting):
    edges = _hot(splitting).select(F.col("k").alias("src"), F.crc32("value").alias("dst"))
    weighted = G.transition_weights(edges)
    assert _skewed_joins(weighted) >= 1
    assert weighted.where("src = 1").agg(F.sum("transition")).first()[0] == pytest.approx(1)
