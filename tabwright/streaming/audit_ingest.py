"""Continuous ingest of audit-log files into the clean, partitioned log.

Each micro-batch is validated like the batch ingest.  Valid rows are
de-duplicated within the batch and then anti-joined against the rows stored
by *earlier* batches on ``(table_name, change_date, audit_id)``: copies are
exact, so a copy always lands in the same table/day folder as its original,
and the join only has to read the folders the batch touches.  Late rows are
stored whatever their time.  Invalid rows go to the quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tabwright.plans.audit import CLEAN_COLUMNS, split_log
from tabwright.session import fresh_run_path
from tabwright.sources.schemas import CLEAN_AUDIT_LOG, QUARANTINE
from tabwright.streaming.common import file_stream, not_stored_before, read_if_exists, run_to_end, with_batch, write_batch

CLEAN_STORE = with_batch(CLEAN_AUDIT_LOG)
QUARANTINE_STORE = with_batch(QUARANTINE)


def ingest_batch(spark: SparkSession, clean_path: str, quarantine_path: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()  # read the batch's files once for both outputs
        clean, quarantine = split_log(rows)
        clean = not_stored_before(clean, read_if_exists(spark, clean_path, CLEAN_STORE), batch_id, ["table_name", "change_date", "audit_id"])
        # Contiguous table/day slices per task, as in the batch ingest.
        laid_out = clean.select(*CLEAN_AUDIT_LOG.fieldNames()).repartitionByRange("table_name", "change_date", "audit_id")
        write_batch(laid_out, clean_path, batch_id, ["table_name", "change_date"])
        write_batch(quarantine, quarantine_path, batch_id)
        rows.unpersist()

    return handle


def start_audit_ingest(spark: SparkSession, source: str, clean_path: str, quarantine_path: str, checkpoint: str, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None, available_now: bool = True):
    stream = file_stream(spark, source, "audit_log", file_glob, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(ingest_batch(spark, clean_path, quarantine_path)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_ingested(spark: SparkSession, clean_path: str) -> DataFrame:
    stored = read_if_exists(spark, clean_path, CLEAN_STORE)
    if stored is None:
        return spark.createDataFrame([], T.StructType([CLEAN_AUDIT_LOG[c] for c in CLEAN_COLUMNS]))
    return stored.select(*CLEAN_COLUMNS)


def stream_audit_ingest(spark: SparkSession, base: str, run: str | None = None) -> DataFrame:
    """Ingest the audit-log files in ``base`` as a stream until caught up; return the clean log."""
    run = run or fresh_run_path(spark, "stream_audit_ingest")
    query = start_audit_ingest(spark, base, f"{run}/clean_log", f"{run}/quarantine", f"{run}/checkpoint", file_glob="audit_log*.parquet")
    run_to_end(query)
    return read_ingested(spark, f"{run}/clean_log")


def read_quarantined(spark: SparkSession, quarantine_path: str) -> DataFrame | None:
    return read_if_exists(spark, quarantine_path, QUARANTINE_STORE)
