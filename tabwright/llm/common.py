"""Pieces shared by the text operators: table reads, Arrow batch limits and shared scratch tables."""

from __future__ import annotations

import ctypes
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tabwright.llm.words import forget_words
from tabwright.session import ensure_checkpoint_dir

#: Arrow batches handed to Python hold at most this many bytes, so one batch of long texts fits a worker.
BATCH_BYTES = 4 << 20


def read(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read ``<base>/<name>.parquet``; Spark reads single files and folders of part files alike."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front while ``df`` has a column of that name."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def limit_batches(spark: SparkSession, size: int = BATCH_BYTES) -> None:
    """Bound the Arrow batches sent to Python workers by bytes, because text lengths vary a thousandfold."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(size))


def give_back_memory() -> None:
    """Empty the worker's word table and return its free memory to the system."""
    forget_words()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def freeing(work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``work``, after whose last batch the worker gives its memory back.

    Spark keeps Python workers for the next stages, so what one stage leaves behind
    would add to what the next one needs.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from work(batches)
        finally:
            give_back_memory()

    return run


def scratch_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` below the shared checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{job}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared checkpoint folder and read it back.

    Later steps then read the stored columns they need instead of running the
    steps before again, and a lost executor costs no recomputation.
    """
    path = scratch_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
