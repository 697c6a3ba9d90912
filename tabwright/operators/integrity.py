"""Constraint checks that return the violating rows.

Parquet tables enforce no keys, uniqueness, lengths or references, so these
checks run as jobs after a write.  All of them are single scans, aggregations
or anti joins; none collects a group in one place.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ColumnRule:
    """``not_null`` or ``max_length`` (Unicode characters) on one column."""

    column: str
    rule: str
    limit: int | None = None

    def broken(self) -> Column:
        c = F.col(self.column)
        if self.rule == "not_null":
            return c.isNull()
        if self.rule == "max_length":
            return F.coalesce(F.char_length(c) > F.lit(self.limit), F.lit(False))
        raise ValueError(f"unknown rule {self.rule}")


def column_violations(df: DataFrame, table_name: str, pk: str, rules: Sequence[ColumnRule]) -> DataFrame:
    """One row per broken rule per row: ``table_name, pk, column_name, rule``.

    All rules of a table are checked in one pass over it.
    """
    checks = [F.when(r.broken(), F.struct(F.lit(r.column).alias("column_name"), F.lit(r.rule).alias("rule"))) for r in rules]
    found = df.select(F.col(pk).alias("pk"), F.filter(F.array(*checks), lambda x: x.isNotNull()).alias("_v"))
    return found.where(F.size("_v") > 0).select(
        F.lit(table_name).alias("table_name"), F.col("pk").cast("bigint").alias("pk"), F.explode("_v").alias("_e")
    ).select("table_name", "pk", "_e.column_name", "_e.rule")


def foreign_key_violations(child: DataFrame, parent: DataFrame, child_col: str, parent_col: str) -> DataFrame:
    """Child rows whose non-null reference matches no parent key (a null reference passes)."""
    parents = parent.select(F.col(parent_col).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
    return child.where(F.col(child_col).isNotNull()).join(parents, F.col(child_col) == F.col("_parent_key"), "left_anti")


def key_violations(df: DataFrame, key: str, count_name: str = "copies") -> DataFrame:
    """Primary-key check: one row for null (if any) and one per key held by two or more rows."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    return counts.where(F.col(key).isNull() | (F.col(count_name) > 1))


def unique_violations(df: DataFrame, cols: Sequence[str], id_col: str) -> DataFrame:
    """Values of ``cols`` (all non-null) held by two or more rows, with their sorted ids.

    Counting happens first with a map-side combined aggregate; ids are only
    gathered for the values that actually repeat.
    """
    cols = list(cols)
    present = df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))
    repeated = present.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    ids = present.join(repeated.select(*cols), on=cols, how="left_semi").groupBy(*cols).agg(F.array_sort(F.collect_list(id_col)).alias("ids"))
    return repeated.join(ids, on=cols, how="inner")
