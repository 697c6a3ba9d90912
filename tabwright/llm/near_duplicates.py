"""Near-duplicate documents by MinHash banding, verified on full sets of word 5-grams.

1.  Documents with equal sets form a class, and one of each class goes on.
2.  MinHash signatures are cut into bands.  Documents that agree on a band
    share a bucket, and each member is paired with one leader of the bucket,
    another one for every band, so a bucket of ``n`` gives ``n - 1`` pairs.
3.  Pairs whose signatures agree well enough join documents to groups.
4.  Within a group, all sets are compared exactly, in blocks.  Blocks report each
    document's number of links and a spanning forest of the links, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabwright.llm.blocks import compare_in_blocks
from tabwright.llm.common import freeing, limit_batches, materialize, read, unused_name
from tabwright.llm.components import components
from tabwright.llm.words import mixed, plain_words, shingles, word_hashes

WORDS, THRESHOLD = 5, 0.8
HASHES, RECALL = 128, 0.999
#: Signatures may fall short of the threshold by this much, over four standard errors, before a pair is dropped.
MARGIN = 0.15
#: Documents compared at a time.
BLOCK = 256
NULL_ID = -(1 << 63)

_FACTORS = mixed(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)
SKETCH = "id bigint, class bigint, n int, bands array<bigint>, signature binary"


def choose_bands(threshold: float = THRESHOLD, recall: float = RECALL, hashes: int = HASHES) -> tuple[int, int]:
    """(bands, rows per band): the most selective cut that still finds pairs at the threshold with the target recall."""
    for rows in range(hashes, 0, -1):
        bands = hashes // rows
        if 1 - (1 - threshold**rows) ** bands >= recall:
            return bands, rows
    return hashes, 1


def shingle_set(text: str) -> np.ndarray:
    """Hashes of the different word 5-grams of a plain text; a shorter text is one, an empty one none."""
    return np.unique(shingles(word_hashes(text.split()), WORDS))


def signature(grams: np.ndarray) -> np.ndarray:
    """The smallest value of every hash function over the set."""
    low = np.full(HASHES, np.iinfo(np.uint64).max)
    for at in range(0, len(grams), 1024):
        np.minimum(low, (grams[at : at + 1024, None] * _FACTORS).min(0), out=low)
    return low


def sketches(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document the class (hash of the set), its size, the band hashes and a byte per hash function."""
    bands, rows = choose_bands()
    source = docs.select(F.coalesce(F.col(id_column).cast("bigint"), F.lit(NULL_ID)).alias("id"), plain_words(F.col(text_column)).alias("text"))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offsets = mixed(np.arange(bands, dtype=np.uint64) + np.uint64(1 << 32))
        for batch in batches:
            classes, sizes, band_rows, signatures = [], [], [], []
            for text in batch.column("text").to_pylist():
                grams = shingle_set(text)
                low = mixed(signature(grams))
                keys = offsets.copy()
                for k in range(rows):
                    keys = mixed(keys + low[: bands * rows].reshape(bands, rows)[:, k])
                classes.append(mixed(grams + np.uint64(1)).sum(dtype=np.uint64).astype(np.int64))
                sizes.append(len(grams))
                band_rows.append(keys.astype(np.int64) if len(grams) else None)
                signatures.append(low.astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(classes, pa.int64()), pa.array(sizes, pa.int32()), pa.array(band_rows, pa.list_(pa.int64())), pa.array(signatures, pa.binary())],
                names=["id", "class", "n", "bands", "signature"],
            )

    return source.mapInArrow(freeing(sketch), SKETCH)


@F.pandas_udf(T.DoubleType())
def agreement(a: pd.Series, b: pd.Series) -> pd.Series:
    """Share of hash functions on which two signatures agree: an estimate of the sets' similarity."""
    left, right = (np.frombuffer(b"".join(s), np.uint8).reshape(-1, HASHES) for s in (a, b))
    return pd.Series((left == right).mean(1))


def candidate_groups(firsts: DataFrame) -> DataFrame:
    """``node`` and ``component`` of all documents that look similar to another one."""
    entries = firsts.select("id", F.explode("bands").alias("band"))
    order = F.struct(F.xxhash64("id", "band").alias("o"), F.col("id"))
    leaders = entries.groupBy("band").agg(F.min(order).alias("leader"), F.count("*").alias("n")).where("n > 1").select("band", F.col("leader.id").alias("leader"))
    pairs = entries.join(leaders, "band").where("id != leader").select("id", "leader").distinct()
    own = firsts.select("id", "signature")
    joined = pairs.join(own, "id").join(own.select(F.col("id").alias("leader"), F.col("signature").alias("other")), "leader")
    return components(joined.where(agreement("signature", "other") >= THRESHOLD - MARGIN).select("id", "leader"))


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Jaccard similarity of every left with every right set."""
    sizes = [np.array([len(s) for s in side]) for side in (left, right)]
    _, place, counts = np.unique(np.concatenate([*left, *right]), return_inverse=True, return_counts=True)
    shared = np.cumsum(counts > 1) - 1
    row = np.repeat(np.arange(len(left) + len(right)), np.concatenate(sizes))
    kept = counts[place] > 1
    row, column = row[kept], shared[place[kept]]
    common = np.zeros((len(left), len(right)), np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    step = 4096
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, step):
        a, b = np.searchsorted(column, [low, low + step])
        has = np.zeros((len(left) + len(right), step), np.float32)
        has[row[a:b], column[a:b] - low] = 1
        common += has[: len(left)] @ has[len(left) :].T
    return common / (sizes[0][:, None] + sizes[1][None, :] - common)


def similar_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group and number of links of every document.

    Returns one row per input row: the id, ``class_id`` (the smallest id of the
    documents reachable by links, its own included) and ``n_links`` (other
    documents whose 5-gram sets have a Jaccard similarity of THRESHOLD or more).
    Null, empty and wordless texts link with nothing.  Rows that share an id
    count as one document; a null id counts as the smallest one.
    """
    limit_batches(docs.sparkSession)
    drawn = materialize(sketches(docs, id_column, text_column), "sketches")
    with_words = drawn.where("n > 0")
    classes = materialize(with_words.groupBy("class").agg(F.min("id").alias("first"), F.count("*").alias("copies")), "classes")
    firsts = with_words.join(classes.select("class", F.col("first").alias("id")), ["class", "id"], "left_semi")
    groups = materialize(candidate_groups(firsts), "groups")

    members = groups.join(classes.select(F.col("first").alias("node"), "copies"), "node")
    texts = docs.select(F.coalesce(F.col(id_column).cast("bigint"), F.lit(NULL_ID)).alias("node"), F.col(text_column).alias("text"))
    members = _with_sets(members.join(texts, "node").select("component", F.col("node").alias("id"), "copies", plain_words(F.col("text")).alias("text")))
    found = materialize(compare_in_blocks(members, groups, similar_sets, BLOCK), "links")

    linked = found.groupBy("id").agg(F.sum("links").alias("links"))
    joined = components(found.select("id", "other"))
    result = classes.join(linked, F.col("first") == F.col("id"), "left").join(joined, F.col("first") == F.col("node"), "left").select(
        "class", F.coalesce("component", "first").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    out = with_words.select("id", "class").join(result, "class").select("id", "class_id", "n_links")
    out = out.union(drawn.where("n = 0").select("id", "id", F.lit(0).cast("bigint")))
    plain = lambda c: F.when(F.col(c) != NULL_ID, F.col(c))
    return out.select(plain("id").alias(id_column), plain("class_id").alias("class_id"), "n_links")


def _with_sets(members: DataFrame) -> DataFrame:
    """Replace each member's text by its set of 5-grams."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = pa.array([shingle_set(t).tobytes() for t in batch.column("text").to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in ("component", "id", "copies")], grams], names=["component", "id", "copies", "content"])

    return members.mapInArrow(freeing(sets), "component bigint, id bigint, copies bigint, content binary")


def similar_sets(left: list[bytes], right: list[bytes]) -> np.ndarray:
    """Which left sets reach the threshold with which right sets."""
    return overlaps(*([np.frombuffer(s, np.uint64) for s in side] for side in (left, right))) >= THRESHOLD


def keep_first_of_similar(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` without documents that are near copies of one with a smaller id, linked in steps."""
    name = unused_name(docs, "_later")
    later = similar_documents(docs, id_column).where(~F.col(id_column).eqNullSafe(F.col("class_id"))).select(F.col(id_column).alias(name))
    return docs.join(later, F.col(id_column).eqNullSafe(F.col(name)), "left_anti")


def document_groups(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate group and number of near copies of every document."""
    return similar_documents(read(spark, base, "documents"))
