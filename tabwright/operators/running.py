"""Running aggregates over a global order, computed without a single-task window.

``max(x) over (order by id rows between unbounded preceding and 1 preceding)``
with no partition runs in one task.  Instead the ids are cut into ranges at
approximate quantiles, each range computes its own running value, and a tiny
table of per-range totals (one row per range, a bound we choose) supplies the
carry-in from all earlier ranges through a broadcast join.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGE = "_range"


def add_range_buckets(df: DataFrame, order_col: str, rows_per_range: int = 2_000_000) -> tuple[DataFrame, int]:
    """Tag rows with a range number that is monotone in ``order_col``."""
    n = df.count()
    ranges = max(1, math.ceil(n / rows_per_range))
    if ranges == 1:
        return df.withColumn(RANGE, F.lit(0)), 1
    probs = [i / ranges for i in range(1, ranges)]
    cuts = df.select(F.col(order_col).cast("double").alias("_o")).approxQuantile("_o", probs, 1.0 / (4 * ranges))
    splits = [-math.inf, *sorted(set(cuts)), math.inf]
    tagged = df.withColumn("_o", F.col(order_col).cast("double"))
    tagged = Bucketizer(splits=splits, inputCol="_o", outputCol="_rb").transform(tagged)
    return tagged.withColumn(RANGE, F.col("_rb").cast("int")).drop("_o", "_rb"), len(splits) - 1


def with_prior_max(df: DataFrame, order_col: str, value_col: str, name: str = "prior_max", rows_per_range: int = 2_000_000) -> DataFrame:
    """Add the greatest ``value_col`` among rows with a smaller ``order_col``.

    ``order_col`` must be unique (deduplicate first); rows with a null value
    or order are expected to be removed by the caller.
    """
    tagged, ranges = add_range_buckets(df, order_col, rows_per_range)
    inside = Window.partitionBy(RANGE).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    tagged = tagged.withColumn("_in_range", F.max(value_col).over(inside))
    if ranges == 1:
        return tagged.withColumnRenamed("_in_range", name).drop(RANGE)
    totals = tagged.groupBy(RANGE).agg(F.max(value_col).alias("_range_max"))
    earlier = Window.orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(RANGE, F.max("_range_max").over(earlier).alias("_carry"))
    out = tagged.join(F.broadcast(carry), on=RANGE, how="inner")
    return out.withColumn(name, F.greatest("_in_range", "_carry")).drop("_in_range", "_carry", RANGE)
