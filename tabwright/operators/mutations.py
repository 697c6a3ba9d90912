"""Inserts, updates and deletes on immutable tables.

Every mutation returns the new table as a DataFrame (to be written as a new
version) together with what it did: rows affected per key and one change row
per touched row.  Nothing is modified in place, and a null is a legal new
value, so updates use a match flag instead of ``coalesce``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.operators.keys import assign_sequence, max_key


def change_rows(rows: DataFrame, table_name: str, op: str, key: str, old: Column | None, new: Column | None, change_time: Column, user_name: Column) -> DataFrame:
    """Canonical change-log rows: table, op (I/U/D), key, old and new images, time, user.

    A missing image is a typed null of the other image's struct type.
    """
    if old is None and new is None:
        raise ValueError("a change needs an old or a new image")
    image_type = rows.select((old if old is not None else new).alias("_img")).schema["_img"].dataType
    old_col = old if old is not None else F.lit(None).cast(image_type)
    new_col = new if new is not None else F.lit(None).cast(image_type)
    return rows.select(
        F.lit(table_name).alias("table_name"),
        F.lit(op).alias("op"),
        F.col(key).alias("key"),
        old_col.alias("old"),
        new_col.alias("new"),
        change_time.alias("change_time"),
        user_name.alias("user_name"),
    )


def insert_rows(target: DataFrame, rows: DataFrame, key: str, order_col: str, defaults: Mapping[str, Column]) -> DataFrame:
    """Rows to append to ``target`` from a request that names only some columns.

    Columns missing from the request take ``defaults`` (or null); an explicit
    null stays null.  A key that is absent or null is drawn from the sequence
    above the largest key of the table and the request, in ``order_col`` order.
    """
    out = rows
    for name in target.columns:
        if name not in out.columns and name != key:
            out = out.withColumn(name, defaults.get(name, F.lit(None)).cast(target.schema[name].dataType))
    if key not in out.columns:
        out = out.withColumn(key, F.lit(None).cast("bigint"))
    explicit = out.where(F.col(key).isNotNull())
    pending = out.where(F.col(key).isNull()).drop(key)
    numbered = assign_sequence(pending, [order_col], max(max_key(target, key), max_key(explicit, key)), key)
    both = explicit.unionByName(numbered.select(*explicit.columns))
    return both.select(*[F.col(c).cast(target.schema[c].dataType).alias(c) for c in target.columns])


def update_by_key(df: DataFrame, updates: DataFrame, key: str, set_cols: Sequence[str]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Set ``set_cols`` on every row whose key is in ``updates``; never insert.

    Returns ``(new_table, affected, updated)`` where ``affected`` has one row
    per update key with ``rows_affected`` (0 when absent) and ``updated`` holds
    the old and new images of the changed rows.  Copies of an update count
    once; different updates for one key fail the job, as their order is unknown.
    """
    set_cols = list(set_cols)
    different = updates.select(F.col(key).alias("_uk"), *[F.col(c).alias(f"_new_{c}") for c in set_cols]).where(F.col("_uk").isNotNull()).distinct()
    single = F.when(F.count("*") > 1, F.raise_error(F.concat(F.lit("several updates for key "), F.col("_uk").cast("string"))).cast("boolean")).otherwise(F.lit(True))
    incoming = different.groupBy("_uk").agg(*[F.first(f"_new_{c}").alias(f"_new_{c}") for c in set_cols], single.alias("_hit"))
    joined = df.join(incoming, F.col(key) == F.col("_uk"), "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    new_table = joined.select(*[F.when(hit, F.col(f"_new_{c}")).otherwise(F.col(c)).cast(df.schema[c].dataType).alias(c) if c in set_cols else F.col(c) for c in df.columns])
    updated = joined.where(hit).select(
        F.col(key),
        F.struct(*[F.col(c) for c in df.columns]).alias("old"),
        F.struct(*[(F.col(f"_new_{c}").cast(df.schema[c].dataType) if c in set_cols else F.col(c)).alias(c) for c in df.columns]).alias("new"),
    )
    per_key = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("rows_affected"))
    affected = (
        updates.select(key).distinct().join(per_key, on=key, how="left").select(key, F.coalesce("rows_affected", F.lit(0)).cast("bigint").alias("rows_affected"))
    )
    return new_table, affected, updated


def delete_by_key(df: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Remove every row whose key is in ``keys``.

    Returns ``(remaining, affected, deleted)``; ``affected`` lists every
    requested key with the number of rows removed (0 when not found).
    """
    wanted = keys.select(key).where(F.col(key).isNotNull()).distinct()
    remaining = df.join(wanted, on=key, how="left_anti")
    deleted = df.join(wanted, on=key, how="left_semi")
    per_key = deleted.groupBy(key).agg(F.count(F.lit(1)).alias("rows_affected"))
    affected = keys.select(key).distinct().join(per_key, on=key, how="left").select(key, F.coalesce("rows_affected", F.lit(0)).cast("bigint").alias("rows_affected"))
    return remaining, affected, deleted


def in_subquery_flag(df: DataFrame, column: str, sub: DataFrame, sub_column: str, name: str) -> DataFrame:
    """Add boolean ``name``: ``column IN (SELECT sub_column FROM sub)``; a null never matches.

    The subquery's values are de-duplicated before the join, so no row of
    ``df`` is repeated.
    """
    values = sub.select(F.col(sub_column).alias("_in_value")).where(F.col("_in_value").isNotNull()).distinct()
    joined = df.join(values, F.col(column) == F.col("_in_value"), "left")
    return joined.withColumn(name, F.col("_in_value").isNotNull()).drop("_in_value")


def update_where(df: DataFrame, sets: Mapping[str, Column], hit: Column) -> tuple[DataFrame, DataFrame]:
    """Apply SET expressions to rows where ``hit`` is true, all evaluated on old values.

    Returns ``(new_table, hit_rows)``; ``hit_rows`` carries the old columns
    and the new values as ``new_<column>``.
    """
    is_hit = F.coalesce(hit, F.lit(False))
    flagged = df.withColumn("_hit", is_hit)
    for name, expr in sets.items():
        flagged = flagged.withColumn(f"new_{name}", expr.cast(df.schema[name].dataType))
    new_table = flagged.select(*[F.when(F.col("_hit"), F.col(f"new_{c}")).otherwise(F.col(c)).alias(c) if c in sets else F.col(c) for c in df.columns])
    hits = flagged.where(F.col("_hit")).drop("_hit")
    return new_table, hits


def delete_where(df: DataFrame, hit: Column | None) -> tuple[DataFrame, DataFrame]:
    """Split into ``(remaining, deleted)``; no condition deletes every row, a null condition keeps the row."""
    if hit is None:
        return df.limit(0), df
    is_hit = F.coalesce(hit, F.lit(False))
    return df.where(~is_hit), df.where(is_hit)
