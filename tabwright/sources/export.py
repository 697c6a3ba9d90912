"""Rendering rows as SQL ``INSERT`` statements for moving them to another database."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabwright.functions.text import datetime_text, sql_string_literal


def sql_literal(c: Column, dtype: T.DataType) -> Column:
    """A SQL literal for one value of ``dtype``; null is ``NULL``."""
    if isinstance(dtype, (T.StringType, T.VarcharType, T.CharType)):
        return sql_string_literal(c)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.when(c.isNull(), F.lit("NULL")).otherwise(F.concat(F.lit("TIMESTAMP '"), datetime_text(c), F.lit("'")))
    if isinstance(dtype, T.DateType):
        return F.when(c.isNull(), F.lit("NULL")).otherwise(F.concat(F.lit("DATE '"), F.date_format(c, "yyyy-MM-dd"), F.lit("'")))
    if isinstance(dtype, T.BooleanType):
        return F.when(c.isNull(), F.lit("NULL")).when(c, F.lit("TRUE")).otherwise(F.lit("FALSE"))
    return F.coalesce(c.cast("string"), F.lit("NULL"))


def insert_statements(df: DataFrame, table: str, key: str | None = None) -> DataFrame:
    """One ``INSERT INTO table (cols) VALUES (...);`` per row, every row kept (repeats included).

    With ``key`` the result is ``key, statement``; otherwise ``statement`` only.
    """
    columns = df.columns
    values: list[Column] = []
    for i, field in enumerate(df.schema.fields):
        if i:
            values.append(F.lit(", "))
        values.append(sql_literal(F.col(field.name), field.dataType))
    statement = F.concat(F.lit(f"INSERT INTO {table} ({', '.join(columns)}) VALUES ("), *values, F.lit(");"))
    return df.select(*([key] if key else []), statement.alias("statement"))
