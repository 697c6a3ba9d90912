"""Incremental change reports: every micro-batch reports only entries not reported before.

Each batch counts its new valid entries per table and operation and archives
one report (three rows) under its ``batch_id``; the ids it reported are kept
alongside, partitioned by change date, so later copies of an entry, in
another batch or after a restart, are recognised and skipped.  Replaying a
batch overwrites that batch's report and ids, so nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabwright.plans.reports import count_changes, shop_table_list, with_all_tables
from tabwright.plans.shop_tables import valid_entries
from tabwright.session import fresh_run_path
from tabwright.streaming.common import BATCH_COL, file_stream, not_stored_before, read_if_exists, run_to_end, write_batch

SEEN_SCHEMA = T.StructType([T.StructField("audit_id", T.LongType()), T.StructField("change_date", T.DateType()), T.StructField(BATCH_COL, T.LongType())])
REPORT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("_order", T.IntegerType()),
        T.StructField("inserts", T.LongType()),
        T.StructField("updates", T.LongType()),
        T.StructField("deletes", T.LongType()),
        T.StructField(BATCH_COL, T.LongType()),
    ]
)


def report_batch(spark: SparkSession, archive: str, seen_path: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        entries = valid_entries(batch, need_key=False, columns=["audit_id", "t_name", "operation_type", "change_time"]).where(F.col("change_time").isNotNull()).withColumn("change_date", F.to_date("change_time"))
        entries = not_stored_before(entries, read_if_exists(spark, seen_path, SEEN_SCHEMA), batch_id, ["change_date", "audit_id"])
        entries = entries.persist()
        write_batch(with_all_tables(spark, count_changes(entries)), archive, batch_id)
        seen_ids = entries.select("audit_id", "change_date").repartitionByRange("change_date", "audit_id")
        write_batch(seen_ids, seen_path, batch_id, ["change_date"])
        entries.unpersist()

    return handle


def start_change_report(spark: SparkSession, source: str, archive: str, seen_path: str, checkpoint: str, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None):
    stream = file_stream(spark, source, "audit_log", file_glob, max_files_per_trigger)
    return stream.writeStream.foreachBatch(report_batch(spark, archive, seen_path)).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def report_totals(spark: SparkSession, archive: str) -> DataFrame:
    """Sum of all archived batch reports, one row per shop table."""
    stored = read_if_exists(spark, archive, REPORT_SCHEMA)
    tables = shop_table_list(spark)
    if stored is None:
        sums = tables.select("table_name", *[F.lit(0).cast("bigint").alias(c) for c in ("inserts", "updates", "deletes")])
    else:
        sums = stored.groupBy("table_name").agg(*[F.sum(c).cast("bigint").alias(c) for c in ("inserts", "updates", "deletes")])
    out = tables.join(sums, on="table_name", how="left").orderBy("_order")
    return out.select("table_name", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("inserts", "updates", "deletes")])


def stream_change_report(spark: SparkSession, base: str, run: str | None = None) -> DataFrame:
    """Report the audit-log files in ``base`` batch by batch; return the totals over all reports."""
    run = run or fresh_run_path(spark, "stream_change_report")
    query = start_change_report(spark, base, f"{run}/reports", f"{run}/seen", f"{run}/checkpoint", file_glob="audit_log*.parquet")
    run_to_end(query)
    return report_totals(spark, f"{run}/reports")
