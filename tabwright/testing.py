"""Helpers for testing jobs: run reference SQL with DuckDB and compare row multisets.

DuckDB runs in-process over the same Parquet files (one view per table), so a
job can be checked against a plain-SQL statement of its result.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame


def normalise(value: Any) -> Any:
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    if isinstance(value, Decimal):
        return value.normalize() if value == value.to_integral_value() else value.normalize()
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return list(df.columns), [tuple(normalise(v) for v in row) for row in rows]


def duckdb_rows(sql: str, base: str | Path) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(Path(base).glob("*.parquet")):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = [tuple(normalise(v) for v in row) for row in cur.fetchall()]
    con.close()
    return names, rows


def _key(row: tuple) -> tuple:
    return tuple((v is None, str(v)) for v in row)


def diff_rows(expected: list[tuple], actual: list[tuple], limit: int = 5) -> str:
    want, got = Counter(expected), Counter(actual)
    missing = sorted((want - got).elements(), key=_key)[:limit]
    extra = sorted((got - want).elements(), key=_key)[:limit]
    if not missing and not extra:
        return ""
    return f"{len(expected)} expected rows, {len(actual)} actual; missing {missing}; unexpected {extra}"


def assert_matches_sql(df: DataFrame, sql: str, base: str | Path) -> None:
    """The job's rows equal the SQL's rows as multisets, with the same column names."""
    names, actual = spark_rows(df)
    want_names, expected = duckdb_rows(sql, base)
    assert names == want_names, f"columns {names} != {want_names}"
    problem = diff_rows(expected, actual)
    assert not problem, problem
