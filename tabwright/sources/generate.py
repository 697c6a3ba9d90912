"""Deterministic generated rows for filling test tables.

Values come from a hash of the row id and a seed, not from ``rand()``, so
the same call gives the same rows however the range is partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def generate_rows(spark: SparkSession, n: int, lo: int = 1, hi: int = 1_000_000, seed: int = 0, integers: bool = True) -> DataFrame:
    """``id`` 1..n with ``val`` drawn uniformly from ``[lo, hi]`` (whole numbers, or fractions)."""
    ids = spark.range(1, n + 1)
    unit = (F.abs(F.xxhash64(F.col("id"), F.lit(seed))) % F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))
    span = F.lit(float(hi - lo + 1)) if integers else F.lit(float(hi - lo))
    value = F.floor(F.lit(lo) + unit * span).cast("bigint") if integers else (F.lit(float(lo)) + unit * span).cast("decimal(38,10)")
    return ids.select(F.col("id").cast("bigint").alias("id"), value.alias("val"))
