"""Parameterised select requests and small relational building blocks.

A select request names its tables, output columns, join conditions, filters,
IN-subquery filters and grouping as fields, the way a client would send it.
Every field becomes a DataFrame call, so Catalyst still plans the joins,
pushes the filters into the scans and decorrelates the subqueries.  Filter
and expression strings are Spark SQL and are trusted input.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class InSubquery:
    """``column [NOT] IN (SELECT value FROM query)``.

    A null never satisfies ``IN``.  ``NOT IN`` follows SQL: a null column
    value never passes, and a subquery holding a null lets no row pass.
    """

    column: str
    query: DataFrame
    value: str
    negate: bool = False


def select_query(
    tables: Mapping[str, DataFrame],
    select_columns: Sequence[str],
    join_conditions: Sequence[str] = (),
    where_conditions: Sequence[str] = (),
    subquery_conditions: Sequence[InSubquery] = (),
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Join ``tables`` (alias -> frame) in order, filter, group and project.

    ``join_conditions[i]`` joins the (i+1)-th table to those before it.  Each
    filter is applied on its own, so an ``OR`` inside one cannot leak into the
    others.  With ``group_by``, ``select_columns`` lists group outputs (by
    name) and aggregates, each aggregate written ``fn(...) as name``.
    """
    aliases = list(tables)
    if len(join_conditions) != max(0, len(aliases) - 1):
        raise ValueError("one join condition is needed for every table after the first")
    df = tables[aliases[0]].alias(aliases[0])
    for alias, cond in zip(aliases[1:], join_conditions, strict=True):
        df = df.join(tables[alias].alias(alias), F.expr(cond), "inner")
    for cond in where_conditions:
        if cond and cond.strip():
            df = df.where(F.expr(cond))
    for sub in subquery_conditions:
        values = sub.query.select(F.col(sub.value).alias("_in_value"))
        if not sub.negate:
            df = df.join(values.where(F.col("_in_value").isNotNull()).distinct(), F.expr(sub.column) == F.col("_in_value"), "left_semi")
            continue
        # NOT IN: drop matches and null column values; a null in the subquery
        # empties the result (one boolean read by the driver decides that).
        # An empty subquery excludes nothing, rows with a null column value included.
        if values.isEmpty():
            continue
        if not values.where(F.col("_in_value").isNull()).isEmpty():
            df = df.limit(0)
            continue
        df = df.where(F.expr(sub.column).isNotNull()).join(values.distinct(), F.expr(sub.column) == F.col("_in_value"), "left_anti")
    if group_by:
        grouped = df.groupBy(*[F.expr(g) for g in group_by]).agg(*[F.expr(c) for c in select_columns if not _is_group(c, group_by)])
        return grouped.select(*[F.col(_output_name(c)) for c in select_columns])
    return df.select(*[F.expr(c) for c in select_columns])


def select_request(tables: Mapping[str, DataFrame], request: str | Mapping) -> DataFrame:
    """Run a select request given as JSON (or a parsed mapping) with the fields of ``select_query``.

    Fields: ``tables`` (aliases, in join order), ``select_columns``, and
    optionally ``join_conditions``, ``where_conditions``, ``subquery_conditions``
    (objects with ``column``, ``table`` alias, ``value`` and optional ``where``)
    and ``group_by``.  The request itself is a few fields parsed on the driver;
    the tables are never brought there.
    """
    fields = json.loads(request) if isinstance(request, str) else dict(request)
    chosen = {alias: tables[alias] for alias in fields["tables"]}
    subqueries = []
    for sub in fields.get("subquery_conditions", []):
        query = tables[sub["table"]]
        if sub.get("where"):
            query = query.where(F.expr(sub["where"]))
        subqueries.append(InSubquery(sub["column"], query, sub["value"], bool(sub.get("negate", False))))
    return select_query(
        chosen,
        fields["select_columns"],
        fields.get("join_conditions", []),
        fields.get("where_conditions", []),
        subqueries,
        fields.get("group_by", []),
    )


def _is_group(expr: str, group_by: Sequence[str]) -> bool:
    """Whether a selected column repeats a grouping expression or its name; all others are aggregates."""
    return expr.strip() in {name for g in group_by for name in (g.strip(), _output_name(g))}


def _output_name(expr: str) -> str:
    lowered = expr.lower()
    if " as " in lowered:
        return expr[lowered.rindex(" as ") + 4 :].strip()
    return expr.split(".")[-1].strip()


def lookup_by_key(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` for each requested key, plus ``matches`` (0 for a key that is not found).

    Every match is returned (a repeated key gives several rows); a missing
    key gives one row with null columns and ``matches`` 0.
    """
    wanted = keys.select(key).where(F.col(key).isNotNull()).distinct()
    counts = df.join(wanted, on=key, how="left_semi").groupBy(key).agg(F.count(F.lit(1)).alias("matches"))
    found = wanted.join(counts, on=key, how="left").select(key, F.coalesce("matches", F.lit(0)).cast("bigint").alias("matches"))
    return found.join(df, on=key, how="left")


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Row 1 of ``row_number() over (partition by keys order by order)``.

    Spark plans the ``rn = 1`` filter as a group limit applied before the
    shuffle, so each task forwards at most one row per key.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int, rank_name: str = "rank") -> DataFrame:
    """Rows ranked 1..n per group; the rank filter is pushed below the shuffle as a group limit."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= n)


def ordered_listagg(df: DataFrame, keys: Sequence[str], value: Column, order: Sequence[Column], sep: str, name: str) -> DataFrame:
    """String aggregation in a given order per key (``LISTAGG ... WITHIN GROUP``)."""
    items = F.array_sort(F.collect_list(F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], value.alias("_v"))))
    return df.groupBy(*keys).agg(F.array_join(F.transform(items, lambda x: x["_v"]), sep).alias(name))


def set_minus(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows of ``a`` not in ``b`` (``MINUS`` / ``EXCEPT DISTINCT``)."""
    return a.subtract(b)


def set_union(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows of either (``UNION``)."""
    return a.union(b).distinct()
