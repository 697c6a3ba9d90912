"""Change history: point-in-time snapshots, undo, change capture and counters.

Logs follow the *before image* rule: an insert entry carries the new row,
update and delete entries carry the row as it was before the change.  The
state of a key at time ``t`` is therefore decided by the key's *first entry
after t*: an insert means the key did not exist yet, an update or delete
carries exactly the row at ``t``, and a key with no later entry is unchanged
since ``t``, so its current row is the answer.

Finding the first entry per key is an aggregate (``min`` over a struct that
leads with the order columns), which Spark combines map-side, so a key with
a huge number of entries does not end up in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.session import ensure_checkpoint_dir


def first_entry_after(entries: DataFrame, key: str, time_col: str, tiebreak: str, t: Column, image_cols: Sequence[str], op_col: str = "op", inclusive: bool = False) -> DataFrame:
    """Per key, the first entry with time > t (>= t when ``inclusive``), as columns ``key, first``."""
    after = entries.where(F.col(time_col) >= t) if inclusive else entries.where(F.col(time_col) > t)
    packed = F.struct(F.col(time_col).alias("_t"), F.col(tiebreak).alias("_id"), F.col(op_col).alias("op"), *[F.col(c) for c in image_cols])
    return after.groupBy(key).agg(F.min(packed).alias("first"))


def restore_as_of(current: DataFrame, entries: DataFrame, key: str, time_col: str, tiebreak: str, t: Column, op_col: str = "op", inclusive: bool = False) -> DataFrame:
    """The table as it stood at ``t``, rebuilt from its current rows and a before-image log.

    ``entries`` holds ``key``, ``time_col``, ``tiebreak``, ``op_col`` (I/U/D)
    and the table's other columns as the entry's image.  With ``inclusive``
    the changes made exactly at ``t`` are undone too (the state just before
    ``t``); otherwise they count as done.
    """
    image_cols = [c for c in current.columns if c != key]
    firsts = first_entry_after(entries, key, time_col, tiebreak, t, image_cols, op_col, inclusive)
    unchanged = current.join(firsts.select(key), on=key, how="left_anti")
    from_log = firsts.where(F.col("first.op") != "I").select(F.col(key), *[F.col(f"first.{c}").alias(c) for c in image_cols])
    return unchanged.unionByName(from_log.select(*current.columns))


def capture_changes(before: DataFrame, after: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Change rows that turn ``before`` into ``after``: I, D, or U when any column differs (nulls equal)."""
    cols = list(cols)
    b = before.select(F.col(key).alias("_k"), *[F.col(c).alias(f"old_{c}") for c in cols], F.lit(True).alias("_in_before"))
    a = after.select(F.col(key).alias("_k"), *[F.col(c).alias(f"new_{c}") for c in cols], F.lit(True).alias("_in_after"))
    joined = b.join(a, on="_k", how="full_outer")
    same = F.lit(True)
    for c in cols:
        same = same & F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
    op = F.when(F.col("_in_before").isNull(), F.lit("I")).when(F.col("_in_after").isNull(), F.lit("D")).when(~same, F.lit("U"))
    out = joined.withColumn("op", op).where(F.col("op").isNotNull())
    return out.select(F.col("_k").alias(key), "op", *[f"old_{c}" for c in cols], *[f"new_{c}" for c in cols])


#: Up to this many ranges are sent to all tasks (8 bytes each); more are joined by a shuffle.
BROADCAST_RANGES = 1_000_000


def range_digests(snapshot: DataFrame, key: str, cols: Sequence[str], width: int) -> DataFrame:
    """Row count and order-free digest of each range of ``width`` keys."""
    # A hash skips nulls, so the flags tell (null, x) from (x, null).
    row = F.xxhash64(key, *[c for name in cols for c in (F.col(name), F.col(name).isNull())])
    hashed = snapshot.select(F.expr(f"`{key}` div {width}").alias("_range"), row.alias("_row"))
    row = F.col("_row")
    halves = F.sum(row.bitwiseAND(F.lit(0xFFFFFFFF)))
    return hashed.groupBy("_range").agg(F.struct(F.count("*").alias("rows"), F.bit_xor(row).alias("all"), halves.alias("halves")).alias("digest"))


def capture_stored_changes(before: DataFrame, after: DataFrame, key: str, cols: Sequence[str], width: int = 10_000) -> DataFrame:
    """As ``capture_changes``, for two stored snapshots of which most key ranges are equal.

    Digests of ranges of ``width`` whole-number keys are compared first, and only rows of ranges that
    differ are joined.  Both snapshots are read twice, so they should be stored tables
    rather than results still to be computed.  Keys should be unique; rows without a key never match.
    """
    ensure_checkpoint_dir(before.sparkSession)
    old = range_digests(before, key, cols, width).withColumnRenamed("digest", "old")
    new = range_digests(after, key, cols, width).withColumnRenamed("digest", "new")
    differing = old.join(new, "_range", "full_outer").where(~F.col("old").eqNullSafe(F.col("new"))).select("_range").distinct().checkpoint()
    ranges = F.broadcast(differing) if differing.count() <= BROADCAST_RANGES else differing

    def changed(snapshot: DataFrame) -> DataFrame:
        return snapshot.join(ranges, F.expr(f"`{key}` div {width}").eqNullSafe(F.col("_range")), "left_semi")

    return capture_changes(changed(before), changed(after), key, cols)


def group_deltas(changes: DataFrame, kind_col: str, old_col: str, new_col: str, insert: str, update: str, delete: str) -> DataFrame:
    """Signed counter deltas ``(group_id, delta)`` from membership changes.

    Insert adds one to the new group, delete removes one from the old group,
    and an update that moves between groups (nulls compared as values) does
    both.  Null groups receive nothing.
    """
    kind = F.col(kind_col)
    old_g, new_g = F.col(old_col), F.col(new_col)
    moved = ~old_g.eqNullSafe(new_g)
    plus = F.when((kind == insert) | ((kind == update) & moved), new_g)
    minus = F.when((kind == delete) | ((kind == update) & moved), old_g)
    pairs = F.array(F.struct(plus.alias("group_id"), F.lit(1).alias("delta")), F.struct(minus.alias("group_id"), F.lit(-1).alias("delta")))
    exploded = changes.select(F.explode(pairs).alias("_d")).select("_d.group_id", "_d.delta")
    return exploded.where(F.col("group_id").isNotNull())
