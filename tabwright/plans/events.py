"""Jobs on the event stream's table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


#: A JSON string without raw control characters.
JSON_STRING = r'"(?:[^"\\\x00-\x1F]|\\.)*+"'


def is_json_object(text: Column) -> Column:
    """Whether a text is one well-formed JSON object, repeated fields at any depth allowed.

    Wrapped once in an object and once in an array, the text must be the only element of both, so
    nothing can stand behind it.  The functions used also accept single quotes and raw
    control characters, which are ruled out by what is left without the strings.
    """
    bare = F.regexp_replace(text, JSON_STRING, "0")
    in_object = F.size(F.json_object_keys(F.concat(F.lit('{"a":'), text, F.lit("}")))) == 1
    in_array = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.coalesce(text.rlike(r"^\s*\{") & in_object & in_array & ~bare.rlike("[\"']"), F.lit(False))


def typed_props(events: DataFrame) -> DataFrame:
    """``event_id``, ``status`` of the JSON text in ``props`` and its integer field ``k``; of a repeated ``k`` the last counts."""
    text = F.col("props")
    is_object = is_json_object(text)
    k = F.from_json(text, "k variant")["k"]
    status = F.when(text.isNull() | text.rlike(r"^\s*\z"), "MISSING").when(is_object, "OK").otherwise("BAD")
    return events.select("event_id", status.alias("status"), F.when(is_object & (F.schema_of_variant(k) == "BIGINT"), F.try_variant_get(k, "$", "bigint")).alias("k"))


def load_event_props(spark: SparkSession, base: str) -> DataFrame:
    """Load the JSON properties of events, telling missing and faulty documents apart from good ones."""
    return typed_props(spark.read.parquet(f"{base.rstrip('/')}/events.parquet"))
