"""Hourly change counts per table and operation, kept current as the log streams in.

Event time is the entry's ``change_time``; a watermark of six hours bounds
how long copies are remembered, and copies are dropped with
``dropDuplicatesWithinWatermark`` (a copy carries its original's time, so
both fall inside the same watermark span).  Entries later than that are
dropped as too late.  The aggregation runs in update mode and every
micro-batch writes the hours it changed; the current count of an hour is the
one written by the latest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabwright.plans.shop_tables import OPERATIONS, TABLE_ORDER, normalised_table
from tabwright.session import fresh_run_path
from tabwright.streaming.common import BATCH_COL, file_stream, read_if_exists, run_to_end, write_batch

COUNT_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("operation_type", T.StringType()),
        T.StructField("changes", T.LongType()),
        T.StructField(BATCH_COL, T.LongType()),
    ]
)


def hourly_counts(stream: DataFrame) -> DataFrame:
    """Streaming hourly counts of valid entries, each audit id once, however late they arrive.

    The ids seen so far are kept as state (in RocksDB, on disk), since a copy may follow at any time.
    """
    valid = stream.select(
        "audit_id",
        normalised_table().alias("table_name"),
        "operation_type",
        "change_time",
    ).where(F.col("table_name").isin(TABLE_ORDER) & F.col("operation_type").isin(OPERATIONS) & F.col("change_time").isNotNull())
    once = valid.dropDuplicates(["audit_id"])
    # Windows are whole wall-clock hours of change_time, built from its fields so
    # that the session time zone cannot shift them; the state is one count per
    # hour, table and operation.
    c = F.col("change_time")
    hour = F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))
    counts = once.groupBy(hour.alias("window_start"), "table_name", "operation_type").agg(F.count(F.lit(1)).alias("changes"))
    return counts.select("window_start", "table_name", "operation_type", "changes")


def start_windowed_counts(spark: SparkSession, source: str, store: str, checkpoint: str, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None):
    counts = hourly_counts(file_stream(spark, source, "audit_log", file_glob, max_files_per_trigger))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, store, batch_id)

    return counts.writeStream.outputMode("update").foreachBatch(handle).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def current_counts(spark: SparkSession, store: str) -> DataFrame:
    """Latest count of every window written so far."""
    stored = read_if_exists(spark, store, COUNT_SCHEMA)
    if stored is None:
        return spark.createDataFrame([], T.StructType(COUNT_SCHEMA.fields[:-1]))
    latest = stored.withColumn("_rn", F.row_number().over(Window.partitionBy("window_start", "table_name", "operation_type").orderBy(F.col(BATCH_COL).desc())))
    return latest.where(F.col("_rn") == 1).select("window_start", "table_name", "operation_type", "changes")


def stream_windowed_change_counts(spark: SparkSession, base: str, run: str | None = None) -> DataFrame:
    """Hourly counts over the audit-log files in ``base``, streamed until caught up."""
    run = run or fresh_run_path(spark, "stream_windowed_change_counts")
    query = start_windowed_counts(spark, base, f"{run}/counts", f"{run}/checkpoint", file_glob="audit_log*.parquet")
    run_to_end(query)
    return current_counts(spark, f"{run}/counts")
