"""Shared pieces of the streaming jobs: sources, idempotent batch writes, run helpers.

Every stream keeps its progress in a checkpoint folder, so a restart resumes
after the last committed micro-batch.  Jobs that write from ``foreachBatch``
write each batch into its own ``batch_id=<id>`` folder in overwrite mode:
when Spark replays a batch after a failure, the replay replaces that batch's
earlier output instead of adding to it.  Readers see ``batch_id`` as a
partition column, so earlier batches can be selected by folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tabwright.sources.schemas import SCHEMAS

BATCH_COL = "batch_id"


def file_stream(spark: SparkSession, folder: str, table: str, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``table`` that land in ``folder`` (declared schema, no inference).

    A table stored as a folder of part files, ``<folder>/<table>.parquet/``, is
    streamed from there; otherwise ``file_glob`` picks the table's files in ``folder``.
    Raises FileNotFoundError when a glob for one table matches nothing.
    """
    own = spark._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{table}.parquet")
    files = own.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(own) and files.getFileStatus(own).isDirectory():
        folder, file_glob = own.toString(), "*.parquet"
    elif file_glob != "*.parquet" and not files.globStatus(spark._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{file_glob}")):
        raise FileNotFoundError(f"no {file_glob} in {folder}")
    reader = spark.readStream.schema(SCHEMAS[table]).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's rows into folder ``batch_id=<id>`` (a replay overwrites it, never appends twice)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path.rstrip('/')}/{BATCH_COL}={batch_id}")


def read_if_exists(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    try:
        return reader.parquet(path)
    except Exception as exc:
        text = str(exc)
        if "PATH_NOT_FOUND" in text or "does not exist" in text or "UNABLE_TO_INFER_SCHEMA" in text:
            return None
        raise


def not_stored_before(rows: DataFrame, stored: DataFrame | None, batch_id: int, keys: list[str], day: str = "change_date") -> DataFrame:
    """``rows`` of a batch without those whose ``keys`` an earlier batch stored.

    Copies share their day, so only the day folders that the batch touches are read, however long the
    history is.  The days, one value per calendar day, are listed first and become a partition filter.
    """
    if stored is None:
        return rows
    days = [r[0] for r in rows.select(day).distinct().collect()]
    earlier = stored.where((F.col(BATCH_COL) < batch_id) & F.col(day).isin(days)).select(*keys)
    return rows.join(earlier, on=keys, how="left_anti")


def with_batch(schema: T.StructType, extra: list[T.StructField] | None = None) -> T.StructType:
    return T.StructType([*schema.fields, *(extra or []), T.StructField(BATCH_COL, T.LongType())])


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {error}")
