"""Per-key ordered operations that stay balanced when one key is hot.

A plain ``Window.partitionBy(key)`` puts every row of a key into one task; in
a change log a single busy key (a house account, a default group) can hold a
large share of all rows.  The helpers here split each key's sequence into time
buckets (hours by default):

1. work inside ``(key, bucket)`` partitions, which are small and spread out;
2. reduce every bucket to one summary row (first row, last row, count);
3. stitch buckets together with a window over the summaries, which has at
   most one row per bucket and key, then join the result back.

The answers are exactly those of the single-window formulation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"


# Bucket label patterns: the wall-clock time cut to the unit, sortable as text.
BUCKET_PATTERNS = {"day": "yyyy-MM-dd", "hour": "yyyy-MM-dd HH", "minute": "yyyy-MM-dd HH:mm"}


def time_bucket(ts: Column | str, unit: str = "hour") -> Column:
    """Sortable, never-null bucket label of a timestamp.

    The label formats the wall-clock time itself, so it does not depend on
    the session time zone.  Null times get the last bucket, so sequences
    order unknown times after all known ones (ascending with nulls last, as
    in SQL databases).  Callers order rows inside a bucket by the time column
    first, which is null for every row of that last bucket.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.coalesce(F.date_format(ts, BUCKET_PATTERNS[unit]), F.lit("~"))


def with_neighbors(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    bucket: Column,
    carry: Sequence[str],
    prev_name: str | None = "prev",
    next_name: str | None = "next",
) -> DataFrame:
    """Add structs holding the ``carry`` columns of each row's previous and next row per key.

    Rows are ordered by ``order_cols`` ascending within each key; the first
    row's ``prev`` and the last row's ``next`` are null.
    """
    keys, order_cols, carry = list(keys), list(order_cols), list(carry)
    packed = F.struct(*[F.col(c) for c in order_cols + carry])
    base = df.withColumn(BUCKET, bucket).withColumn("_row", packed)
    inner = Window.partitionBy(*keys, BUCKET).orderBy(*order_cols)
    if prev_name:
        base = base.withColumn("_prev_in", F.lag("_row").over(inner))
    if next_name:
        base = base.withColumn("_next_in", F.lead("_row").over(inner))

    # Only the bucket ends a caller needs: the first row feeds "next", the last row "prev".
    ends = ([F.min("_row").alias("_first")] if next_name else []) + ([F.max("_row").alias("_last")] if prev_name else [])
    summary = base.groupBy(*keys, BUCKET).agg(*ends)
    across = Window.partitionBy(*keys).orderBy(BUCKET)
    cols = [*keys, BUCKET]
    if prev_name:
        summary = summary.withColumn("_prev_bucket_last", F.lag("_last").over(across))
        cols.append("_prev_bucket_last")
    if next_name:
        summary = summary.withColumn("_next_bucket_first", F.lead("_first").over(across))
        cols.append("_next_bucket_first")
    out = base.join(summary.select(*cols), on=[*keys, BUCKET], how="inner")

    def pick(inner_col: str, outer_col: str) -> Column:
        chosen = F.coalesce(F.col(inner_col), F.col(outer_col))
        return F.when(chosen.isNull(), F.lit(None)).otherwise(F.struct(*[chosen[c].alias(c) for c in order_cols + carry]))

    if prev_name:
        out = out.withColumn(prev_name, pick("_prev_in", "_prev_bucket_last"))
    if next_name:
        out = out.withColumn(next_name, pick("_next_in", "_next_bucket_first"))
    drop = ["_row", "_prev_in", "_next_in", "_prev_bucket_last", "_next_bucket_first", BUCKET]
    return out.drop(*[c for c in drop if c in out.columns])


def with_ordinal(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], bucket: Column, name: str = "ordinal") -> DataFrame:
    """Number each key's rows 1, 2, ... in ``order_cols`` order without one task per key."""
    keys, order_cols = list(keys), list(order_cols)
    base = df.withColumn(BUCKET, bucket)
    inner = Window.partitionBy(*keys, BUCKET).orderBy(*order_cols)
    base = base.withColumn("_rn", F.row_number().over(inner))
    counts = base.groupBy(*keys, BUCKET).agg(F.count(F.lit(1)).alias("_n"))
    across = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(across), F.lit(0))).drop("_n")
    out = base.join(offsets, on=[*keys, BUCKET], how="inner")
    return out.withColumn(name, (F.col("_offset") + F.col("_rn")).cast("bigint")).drop("_rn", "_offset", BUCKET)
