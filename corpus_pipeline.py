"""From raw documents to token ids: the text operators in the order a training corpus needs them.

Every stage takes ``(spark, docs, base)`` and returns a table; the next one reads it back
from Parquet.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.llm.bpe import encode_texts, read_definition, tokenizer_file
from tabwright.llm.common import materialize, read, unused_name
from tabwright.llm.leaks import drop_leaks, split_items
from tabwright.llm.near_duplicates import keep_first_of_similar
from tabwright.llm.quality import good_ids, keep_sampled
from tabwright.llm.repeats import remove_repeats


def sample_quality(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that do not look like the good labelled ones."""
    return keep_sampled(docs, good_ids(read(spark, base, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_first_of_similar(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Cut passages out of texts that an earlier document holds; documents of which that leaves nothing go."""
    blank = unused_name(docs, "_blank")
    left = remove_repeats(docs.withColumn(blank, F.trim("text") == "")).withColumn("n_chars", F.length("text").cast("bigint"))
    return left.where(F.col("text").isNull() | F.col(blank) | (F.trim("text") != "")).drop(blank)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return drop_leaks(docs, split_items(read(spark, base, "benchmark")))


def encode(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token ids of every document, with the text that they decode to."""
    return encode_texts(docs, read_definition(spark, tokenizer_file()))


STAGES = [
    ("quality sample", sample_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("benchmark leaks", drop_benchmark_leaks),
    ("token ids", encode),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Take ``documents`` through all stages."""
    docs = read(spark, base, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, base), name.replace(" ", "-"))
    return docs
