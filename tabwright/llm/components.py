"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.llm.common import materialize


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it is connected with) for every node of an edge.

    ``edges`` has two columns of one integer type.  Alternates two steps until nothing
    changes: every node links its larger neighbours, then its smaller ones,
    to the smallest node around it.  That ends in one star per component after
    about as many rounds as the logarithm of its size, and no step gathers a
    node's neighbours in one place.
    """
    a, b = edges.columns
    links = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u != v").distinct()
    links, before = materialize(links, "components"), None
    while (now := tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())) != before:
        before = now
        both = links.union(links.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = materialize(smaller.union(least).where("u != v").distinct(), "components")
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(links.select("v", "v").distinct())
