"""Generated keys: dense, ordered sequence numbers without a single-task window.

``row_number()`` over an unpartitioned window numbers all rows in one task.
``assign_sequence`` instead range-partitions the rows on the sort order, pins
that partitioning with a reliable checkpoint, numbers rows inside each
partition, and adds the count of all earlier partitions from a table with one
row per partition (a bound we choose), broadcast to every task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabwright.session import ensure_checkpoint_dir


def _sort_exprs(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order]


def assign_sequence(df: DataFrame, order: Sequence[Column | str], start: Column | int, name: str, partitions: int | None = None) -> DataFrame:
    """Add ``name`` = start + 1, start + 2, ... following ``order``.

    ``order`` entries are column names (ascending, nulls first) or sort
    expressions.  Rows equal in every sort column get consecutive numbers in
    an unspecified order.  ``start`` may be a literal or a one-value column
    from a broadcast scalar (see ``max_key``).
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    sort = _sort_exprs(order)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, *sort).withColumn("_part", F.spark_partition_id())
    ranged = ranged.checkpoint(eager=True)
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    numbered = ranged.withColumn("_rn", F.row_number().over(Window.partitionBy("_part").orderBy(*sort)))
    out = numbered.join(F.broadcast(offsets), on="_part", how="inner")
    start_col = F.lit(start) if isinstance(start, int) else start
    return out.withColumn(name, (start_col + F.col("_offset") + F.col("_rn")).cast("bigint")).drop("_part", "_rn", "_offset")


def max_key(df: DataFrame, key: str) -> int:
    """The largest non-null key, or 0 when there is none (one scalar to the driver)."""
    value = df.agg(F.max(key)).first()[0]
    return int(value) if value is not None else 0


def assign_missing_keys(df: DataFrame, key: str, order: Sequence[Column | str], partitions: int | None = None) -> DataFrame:
    """Fill null ``key`` values with numbers above the largest existing key, keeping explicit keys.

    New keys are consecutive and follow ``order``; no new key can collide with
    an existing one.
    """
    columns = df.columns
    top = max_key(df, key)
    pending = df.where(F.col(key).isNull()).drop(key)
    numbered = assign_sequence(pending, order, top, key, partitions)
    return df.where(F.col(key).isNotNull()).unionByName(numbered.select(*columns))


def replace_by_key(df: DataFrame, column: str, dictionary: DataFrame, value: str, key: str, count: str) -> DataFrame:
    """Replace ``column`` by the ``key`` that ``dictionary`` gives its value; nulls stay null and no row is lost.

    ``dictionary`` has each ``value`` once, with the number of rows that hold it in ``count``.  Values with more
    than a partition's share of all rows would overload the task that joins them, so these, fewer than there are
    partitions, are broadcast, and only the others are shuffled.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total = dictionary.agg(F.sum(count)).first()[0] or 0
    pairs = dictionary.select(F.col(value).alias("_value"), F.col(key).alias("_key"), (F.col(count) * parts > total).alias("_busy"))
    columns = [F.col("_key").alias(key) if c == column else F.col(c) for c in df.columns]
    match = F.col(column) == F.col("_value")
    known = df.join(F.broadcast(pairs.where("_busy")), match, "left")
    settled = known.where(F.col(column).isNull() | F.col("_key").isNotNull()).select(*columns)
    others = known.where(F.col(column).isNotNull() & F.col("_key").isNull()).select(*df.columns)
    return settled.unionByName(others.join(pairs.where("not _busy"), match, "left").select(*columns))
