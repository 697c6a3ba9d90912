"""Exact comparison of all members of a group, in blocks, without emitting pairs."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def groups_of(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[tuple, pd.DataFrame]]:
    """The groups of equal keys in sorted batches, each as one frame."""
    current, parts = None, []
    for batch in batches:
        frame = batch.to_pandas()
        if not len(frame):
            continue
        values = frame[keys].to_numpy()
        heads = np.flatnonzero(np.r_[True, (values[1:] != values[:-1]).any(1)])
        for a, b in zip(heads.tolist(), [*heads[1:].tolist(), len(frame)]):
            key = tuple(values[a].tolist())
            if key != current and parts:
                yield current, pd.concat(parts)
                parts = []
            current = key
            parts.append(frame.iloc[a:b])
    if parts:
        yield current, pd.concat(parts)


def links_of(near: np.ndarray, ids: np.ndarray, copies: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per member: its id, its links weighted by copies, and the first id it is connected with (else its own)."""
    lowest, before = np.arange(len(ids)), None
    while before is None or (before != lowest).any():
        before = lowest
        lowest = np.minimum(lowest, np.where(near, lowest[None, :], len(ids)).min(1, initial=len(ids)))
        lowest = lowest[lowest]
    return ids, near.astype(np.float64) @ copies, ids[lowest]


def compare_in_blocks(members: DataFrame, groups: DataFrame, similar: Callable[[list[bytes], list[bytes]], np.ndarray], size: int) -> DataFrame:
    """Compare all members of each group with each other.

    ``members`` has ``component, id, copies, content`` (binary), ``groups`` one row per
    member with its ``component``.  A group of more than ``size`` members is cut into
    blocks, and every pair of blocks is a task's work of its own.  ``similar`` gives
    the matrix of links between two lists of contents.  Returns ``id``, ``links``
    (to add up per id) and ``other``, edges that connect what is linked.
    """
    blocks = groups.groupBy("component").agg(F.ceil(F.count("*") / size).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    spread = members.join(blocks, "component").withColumn("own", own).withColumn("peer", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    keys = ["component", "i", "j"]
    keyed = spread.select("component", F.least("own", "peer").alias("i"), F.greatest("own", "peer").alias("j"), "own", "id", "copies", "content")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (_, i, j), block in groups_of(batches, keys):
            left, right = block[block["own"] == i], block[block["own"] == j]
            if i == j:
                near = similar(list(left["content"]), list(left["content"]))
                np.fill_diagonal(near, False)
            else:
                across = similar(list(left["content"]), list(right["content"]))
                near = np.block([[np.zeros((len(left),) * 2, bool), across], [across.T, np.zeros((len(right),) * 2, bool)]])
                left = pd.concat([left, right])
            ids, links, others = links_of(near, left["id"].to_numpy(), left["copies"].to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(links.round().astype(np.int64)), pa.array(others, pa.int64())], names=["id", "links", "other"])

    return keyed.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "id bigint, links bigint, other bigint")
