"""Random and reproducible row sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weft.functions.keys import hash_fraction


def bernoulli_sample(df: DataFrame, fraction: float, seed: int | None = None) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    Without a seed the kept rows differ from run to run, as an unseeded split
    does.  Nothing is capped: the expected size is ``fraction`` of the input.
    """
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def seeded_split(df: DataFrame, key: Column | str, fraction: float, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Split rows into ``(sample, rest)`` by a hash of ``seed`` and ``key``.

    A row is in the sample when :func:`weft.functions.hash_fraction` of its key
    is below ``fraction``.  The split depends on nothing but the key, so it is
    the same under any partitioning; the parts are disjoint and complete.
    """
    u = hash_fraction(seed, key)
    return df.where(u < F.lit(fraction)), df.where(u >= F.lit(fraction))
