"""Top-level fields of a JSON text column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def json_fields(df: DataFrame, column: str, keys: Sequence[str], prefix: str = "") -> DataFrame:
    """Add one string column per top-level ``key`` of the JSON in ``column``; null when absent.

    Uses ``json_tuple``, which parses each document once for all keys.
    """
    keys = list(keys)
    names = [f"{prefix}{k}" for k in keys]
    return df.select("*", F.json_tuple(F.col(column), *keys).alias(*names))


def json_field(c: Column, key: str) -> Column:
    """One top-level field of a JSON column as text (``get_json_object``)."""
    return F.get_json_object(c, f"$.{key}")
