"""Near-duplicate embeddings from a graph of links found among vectors that point the same way.

1.  Equal vectors count once, with their number of copies.
2.  Random hyperplanes deal vectors into leaves, several times over.  All vectors of a leaf
    are compared with each other, in blocks if the leaf is crowded, and however many links
    a vector has, it stays connected with all of them.
3.  Vectors linked in steps form a group, within which all links are counted exactly.

How often vectors are dealt follows from the angle at the threshold: whatever the data, a pair that
close lands on different sides of a random hyperplane with a known probability.  So every pair,
be it alone or in a large group, is missed with a probability of MISSED at most.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.llm.blocks import compare_in_blocks
from tabwright.llm.common import limit_batches, materialize, read
from tabwright.llm.components import components

THRESHOLD = 0.95
#: Vectors in a leaf on average, and the largest probability that a link's two vectors never share a leaf.
LEAF, MISSED = 512, 1e-4
#: Leaves are compared in single precision, so a little below the threshold.
SLACK = 1e-4
#: Vectors per block.
BLOCK = 1024


def unit(contents: list[bytes]) -> np.ndarray:
    """Rows of unit length in double precision."""
    rows = np.frombuffer(b"".join(contents), np.float64).reshape(len(contents), -1)
    return rows / np.linalg.norm(rows / np.abs(rows).max(1, keepdims=True), axis=1, keepdims=True) / np.abs(rows).max(1, keepdims=True)


def linked(left: list[bytes], right: list[bytes]) -> np.ndarray:
    """Which left vectors reach the threshold with which right vectors."""
    return unit(left) @ unit(right).T >= THRESHOLD


def maybe_linked(left: list[bytes], right: list[bytes]) -> np.ndarray:
    """The same for unit vectors in single precision, with some that just miss the threshold."""
    a, b = (np.frombuffer(b"".join(x), np.float32).reshape(len(x), -1) for x in (left, right))
    return a @ b.T >= THRESHOLD - SLACK


def first_vectors(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Different usable vectors as bytes of doubles: the smallest ``id`` with each, its ``copies`` and ``dim``."""
    vector = F.col(vector_column).cast("array<double>")
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    kept = vectors.where(F.col(id_column).isNotNull() & usable).select(F.col(id_column).cast("bigint").alias("id"), F.transform(vector, lambda x: x + F.lit(0.0)).alias("vector"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents = [np.array(v, np.float64).tobytes() for v in batch.column("vector").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(contents, pa.binary())], names=["id", "content"])

    return kept.mapInArrow(pack, "id bigint, content binary")


def planes_and_trees(count: int) -> tuple[int, int]:
    """Hyperplanes that make leaves of about LEAF vectors, and how often to deal so that a link is missed with a probability of MISSED at most."""
    bits = max(0, min(36, math.ceil(math.log2(max(1, count) / LEAF))))
    together = (1 - math.acos(THRESHOLD) / math.pi) ** bits
    return bits, math.ceil(math.log(MISSED) / math.log1p(-together)) if bits else 1


def deal_leaves(nodes: DataFrame, count: int) -> DataFrame:
    """Every vector once per tree, as unit vector in single precision; a ``component`` lies on the same side of random hyperplanes."""
    bits, trees = planes_and_trees(count)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents = batch.column("content").to_pylist()
            dims = np.array([len(c) // 8 for c in contents])
            for dim in np.unique(dims).tolist():
                own = np.flatnonzero(dims == dim)
                rows = unit([contents[i] for i in own])
                ids, short = batch.column("id").take(pa.array(own)), pa.array([r.tobytes() for r in rows.astype(np.float32)], pa.binary())
                for tree in range(trees):
                    planes = np.random.default_rng([tree, dim]).normal(size=(dim, bits))
                    side = (rows @ planes > 0) @ (1 << np.arange(bits, dtype=np.int64)) if bits else np.zeros(len(own), np.int64)
                    leaf = (side.astype(np.int64) * trees + tree) * (1 << 16) + dim % (1 << 16)
                    yield pa.RecordBatch.from_arrays([pa.array(leaf, pa.int64()), ids, pa.array(np.ones(len(own), np.int64)), short], names=["component", "id", "copies", "content"])

    return nodes.select("id", "content").mapInArrow(deal, "component bigint, id bigint, copies bigint, content binary")


def link_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Links and group of every vector.

    Returns one row per input row: the id, ``n_links`` (other vectors with a cosine of
    THRESHOLD or more), ``component_id`` (the smallest id reachable by links) and
    ``kept`` (whether that is its own).  Vectors that are null or zero, hold null or
    non-finite numbers or have no id link with nothing, nor do vectors of different length.  Rows
    that share an id should be copies.
    """
    limit_batches(vectors.sparkSession)
    packed = materialize(first_vectors(vectors, id_column, vector_column), "vectors")
    nodes = materialize(packed.groupBy("content").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "vectors")
    dealt = deal_leaves(nodes, nodes.count())
    near = compare_in_blocks(dealt, dealt, maybe_linked, BLOCK).where("id != other").select("id", "other").distinct()
    groups = materialize(components(near), "vector-groups")
    members = groups.join(nodes, F.col("node") == F.col("id")).select("component", "id", "copies", "content")
    links = materialize(compare_in_blocks(members, groups, linked, BLOCK), "vector-links")
    joined = components(links.select("id", "other")).select(F.col("node").alias("id"), "component")
    totals = nodes.join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left").join(joined, "id", "left")
    found = totals.select("content", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    by_id = packed.join(found, "content").select("id", "n_links", "component_id").distinct()
    own = F.col(id_column).cast("bigint")
    out = vectors.select(own.alias("_id")).join(by_id, F.col("_id") == F.col("id"), "left")
    component = F.coalesce("component_id", "_id")
    return out.select(F.col("_id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("_id")).alias("kept"))


def vector_groups(spark: SparkSession, base: str) -> DataFrame:
    """Links and group of every embedding."""
    return link_vectors(read(spark, base, "embeddings"))
