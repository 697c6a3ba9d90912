"""Streams equal their batch forms, also when input arrives in pieces and the job restarts."""

from __future__ import annotations

from pyspark.sql import functions as F

from tabwright.plans.audit import split_log
from tabwright.plans.reports import change_counts
from tabwright.plans.students import encode_student_audit, group_net_change
from tabwright.sources.tables import read_table
from tabwright.streaming import audit_ingest, change_report, students, windowed_counts
from tabwright.streaming.common import run_to_end


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def split_into_files(spark, df, folder, parts, prefix):
    """Write ``df`` as ``parts`` files, by a hash of the first column, in the order they will arrive."""
    key = df.columns[0]
    for i in range(parts):
        piece = df.where(F.pmod(F.hash(key), F.lit(parts)) == i)
        piece.coalesce(1).write.parquet(f"{folder}/tmp_{i}")
        src = next((p for p in (folder / f"tmp_{i}").iterdir() if p.name.endswith(".parquet")))
        src.rename(folder / f"{prefix}_{i}.parquet")


def test_audit_ingest_survives_restart_and_late_copies(spark, sf001, scratch):
    log = read_table(spark, sf001, "audit_log")
    source = scratch / "incoming"
    source.mkdir()
    split_into_files(spark, log, source, 2, "audit_log_a")
    run = str(scratch / "run")
    run_to_end(audit_ingest.start_audit_ingest(spark, str(source), f"{run}/clean", f"{run}/quarantine", f"{run}/ck", file_glob="audit_log*.parquet", max_files_per_trigger=1))
    # After a restart a third file arrives that repeats some earlier entries.
    log.where(F.col("audit_id") < 3000).coalesce(1).write.parquet(str(source / "tmp_late"))
    next(p for p in (source / "tmp_late").iterdir() if p.name.endswith(".parquet")).rename(source / "audit_log_late.parquet")
    run_to_end(audit_ingest.start_audit_ingest(spark, str(source), f"{run}/clean", f"{run}/quarantine", f"{run}/ck", file_glob="audit_log*.parquet"))
    clean, quarantine = split_log(log)
    got = audit_ingest.read_ingested(spark, f"{run}/clean")
    assert got.count() == got.select("audit_id").distinct().count()
    assert rows(got) == rows(clean.select(*got.columns))
    stored_quarantine = audit_ingest.read_quarantined(spark, f"{run}/quarantine")
    assert stored_quarantine.count() == quarantine.count() + log.where(F.col("audit_id") < 3000).join(quarantine.select("audit_id"), "audit_id", "left_semi").count()


def test_change_report_stream_counts_each_entry_once(spark, sf001, scratch):
    log = read_table(spark, sf001, "audit_log")
    source = scratch / "incoming"
    source.mkdir()
    split_into_files(spark, log, source, 3, "audit_log")
    run = str(scratch / "run")
    run_to_end(change_report.start_change_report(spark, str(source), f"{run}/reports", f"{run}/seen", f"{run}/ck", file_glob="audit_log*.parquet", max_files_per_trigger=1))
    log.limit(500).coalesce(1).write.parquet(str(source / "tmp_copies"))
    next(p for p in (source / "tmp_copies").iterdir() if p.name.endswith(".parquet")).rename(source / "audit_log_copies.parquet")
    run_to_end(change_report.start_change_report(spark, str(source), f"{run}/reports", f"{run}/seen", f"{run}/ck", file_glob="audit_log*.parquet"))
    totals = rows(change_report.report_totals(spark, f"{run}/reports"))
    batch = rows(change_counts(log, "1900-01-01 00:00:00").orderBy("_order").drop("_order"))
    assert totals == batch
    assert spark.read.parquet(f"{run}/reports").select("batch_id").distinct().count() == 4


def test_group_counts_and_student_audit_streams_equal_batch(spark, sf001, scratch):
    log = read_table(spark, sf001, "student_log")
    source = scratch / "incoming"
    source.mkdir()
    split_into_files(spark, log, source, 3, "student_log")
    run = str(scratch / "run")
    run_to_end(students.start_group_counts(spark, str(source), f"{run}/deltas", f"{run}/ck1", file_glob="student_log*.parquet", max_files_per_trigger=1))
    run_to_end(students.start_group_counts(spark, str(source), f"{run}/deltas", f"{run}/ck1", file_glob="student_log*.parquet"))
    assert rows(students.current_group_deltas(spark, f"{run}/deltas")) == rows(group_net_change(log))
    run_to_end(students.start_student_audit_log(spark, str(source), f"{run}/audit", f"{run}/ck2", file_glob="student_log*.parquet", max_files_per_trigger=2))
    run_to_end(students.start_student_audit_log(spark, str(source), f"{run}/audit", f"{run}/ck2", file_glob="student_log*.parquet"))
    assert rows(spark.read.parquet(f"{run}/audit")) == rows(encode_student_audit(log))


def test_windowed_counts_count_late_entries(spark, sf001, scratch):
    log = read_table(spark, sf001, "audit_log")
    source = scratch / "incoming"
    source.mkdir()
    # Entries arrive in audit-id order, so late rows really arrive after later times.
    for i, (lo, hi) in enumerate([(0, 8000), (8000, 16000), (16000, 10**12)]):
        log.where((F.col("audit_id") >= lo) & (F.col("audit_id") < hi)).coalesce(1).write.parquet(str(source / f"tmp_{i}"))
        next(p for p in (source / f"tmp_{i}").iterdir() if p.name.endswith(".parquet")).rename(source / f"audit_log_{i}.parquet")
    run = str(scratch / "run")
    run_to_end(windowed_counts.start_windowed_counts(spark, str(source), f"{run}/counts", f"{run}/ck", file_glob="audit_log*.parquet", max_files_per_trigger=1))
    got = windowed_counts.current_counts(spark, f"{run}/counts")
    valid = (
        log.select("audit_id", F.upper(F.trim("table_name")).alias("table_name"), "operation_type", "change_time")
        .where(F.col("table_name").isin("CUSTOMERS", "ORDERS", "ORDER_ITEMS") & F.col("operation_type").isin("I", "U", "D") & F.col("change_time").isNotNull())
        .dropDuplicates(["audit_id"])
    )
    want = valid.groupBy(F.date_trunc("hour", "change_time").cast("timestamp_ntz").alias("window_start"), "table_name", "operation_type").count()
    assert rows(got) == rows(want)
