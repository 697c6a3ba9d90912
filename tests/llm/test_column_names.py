"""Filters keep all columns of a table, whatever their names."""

from __future__ import annotations

from pyspark.sql import functions as F

from tabwright.llm import leaks, near_duplicates, quality, shards

NAMES = ["_leak", "__leak", "_later", "_KEPT", "_address", "_depth", "_own", "_cell", "_found", "row"]


def test_columns_named_like_inner_ones_survive(spark):
    text = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(1, text), (2, text), (3, "something else"), (4, None)], "doc_id bigint, text string")
    docs = docs.select("*", *[F.col("doc_id").alias(n) for n in NAMES])
    items = spark.createDataFrame([(7, "w0 w1 w2 w3 w4 w5 w6 w7", "w8 w9 w10 w11 w12 w13")], "item_id bigint, question string, answer string")
    kept = {
        "leaks": leaks.drop_leaks(docs, items),
        "copies": near_duplicates.keep_first_of_similar(docs),
        "sample": quality.keep_sampled(docs, docs.select("doc_id").limit(0)),
        "shards": shards.assign_shards(docs, limit=100).drop("shard"),
    }
    ids = {"leaks": [3, 4], "copies": [1, 3, 4], "sample": [1, 2, 3, 4], "shards": [1, 2, 3, 4]}
    for step, df in kept.items():
        assert df.columns == docs.columns
        assert sorted(df.select("doc_id", *NAMES).collect()) == [(i,) * (len(NAMES) + 1) for i in ids[step]], step
