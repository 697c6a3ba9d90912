"""Change reports: insert, update and delete counts per shop table, as rows and as HTML.

One aggregate pass counts all nine numbers (three tables by three
operations).  The report archive is an append-only Parquet table; each report
stores the window it covered, so the next report starts exactly where the
last one ended and no change is counted twice or missed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabwright.functions.time import to_datetime, ts_lit
from tabwright.plans.shop_tables import TABLE_ORDER, valid_entries
from tabwright.sources.tables import read_table

# Example start of the reporting window for the job entry points.
DEFAULT_REPORT_START = "2025-05-01 00:00:00"
# Start of the first report when the archive holds none.
EPOCH_START = "1900-01-01 00:00:00"

# Fixed parts of the one-line HTML report.
HTML_HEAD = (
    '<html><head><title>Change report</title></head><body><h1>Change report from {start}</h1>'
    '<table border="1" cellspacing="0" cellpadding="4"><tr><th>Table</th><th>INSERT</th><th>UPDATE</th><th>DELETE</th></tr>'
)
HTML_ROW = "<tr><td>{name}</td><td>{i}</td><td>{u}</td><td>{d}</td></tr>"
HTML_TAIL = "</table></body></html>"

ARCHIVE_SCHEMA = T.StructType(
    [
        T.StructField("report_id", T.LongType()),
        T.StructField("report_date", T.TimestampNTZType()),
        T.StructField("report_start", T.TimestampNTZType()),
        T.StructField("report_end", T.TimestampNTZType()),
        T.StructField("report_content", T.StringType()),
    ]
)


def shop_table_list(spark: SparkSession) -> DataFrame:
    """The three shop tables in report order (the report's fixed row dimension)."""
    return spark.createDataFrame([(name, i) for i, name in enumerate(TABLE_ORDER)], "table_name string, _order int")


def count_changes(entries: DataFrame) -> DataFrame:
    """Counts of I, U and D per table from de-duplicated entries (``t_name``, ``operation_type``)."""
    return entries.groupBy(F.col("t_name").alias("table_name")).agg(
        F.count_if(F.col("operation_type") == "I").alias("inserts"),
        F.count_if(F.col("operation_type") == "U").alias("updates"),
        F.count_if(F.col("operation_type") == "D").alias("deletes"),
    )


def with_all_tables(spark: SparkSession, counts: DataFrame) -> DataFrame:
    """Exactly one row per shop table, zeros where nothing changed, plus ``_order``."""
    out = shop_table_list(spark).join(counts, on="table_name", how="left")
    return out.select(
        "table_name",
        "_order",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("inserts", "updates", "deletes")],
    )


def change_counts(log: DataFrame, start: str | dt.datetime, end: str | dt.datetime | None = None) -> DataFrame:
    """Per shop table, changes with ``start <= change_time < end`` (no end: unbounded), zeros included.

    The key's form plays no part; copies count once.  Keeps ``_order``.
    """
    entries = valid_entries(log, need_key=False, columns=["audit_id", "t_name", "operation_type", "change_time"])
    window = F.col("change_time") >= ts_lit(start)
    if end is not None:
        window = window & (F.col("change_time") < ts_lit(end))
    return with_all_tables(log.sparkSession, count_changes(entries.where(window)))


def render_html(counts: DataFrame, start: str | dt.datetime) -> DataFrame:
    """One row ``report_html`` from the three count rows (which carry ``_order``)."""
    start_text = to_datetime(start).strftime("%Y-%m-%d %H:%M:%S")
    row = F.format_string(HTML_ROW.replace("{name}", "%s").replace("{i}", "%d").replace("{u}", "%d").replace("{d}", "%d"), "table_name", "inserts", "updates", "deletes")
    rows = F.array_sort(F.collect_list(F.struct("_order", row.alias("_html"))))
    body = F.array_join(F.transform(rows, lambda x: x["_html"]), "")
    return counts.agg(F.concat(F.lit(HTML_HEAD.format(start=start_text)), body, F.lit(HTML_TAIL)).alias("report_html"))


def change_report(spark: SparkSession, base: str, start: str | dt.datetime = DEFAULT_REPORT_START, end: str | dt.datetime | None = None) -> DataFrame:
    """Inserts, updates and deletes per shop table from ``start`` (to ``end``, exclusive)."""
    return change_counts(read_table(spark, base, "audit_log"), start, end).orderBy("_order").drop("_order")


def change_report_html(spark: SparkSession, base: str, start: str | dt.datetime = DEFAULT_REPORT_START) -> DataFrame:
    """The change counts from ``start`` rendered as the one-line HTML report."""
    counts = change_counts(read_table(spark, base, "audit_log"), start)
    return render_html(counts, start).select(ts_lit(start).alias("report_start"), "report_html")


def read_archive(spark: SparkSession, archive: str) -> DataFrame | None:
    try:
        return spark.read.schema(ARCHIVE_SCHEMA).parquet(archive)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise


def last_report(spark: SparkSession, archive: str) -> tuple[int, dt.datetime]:
    """``(largest report id, its report_end)``, or ``(0, 1900-01-01)`` for an empty archive."""
    stored = read_archive(spark, archive)
    if stored is None:
        return 0, to_datetime(EPOCH_START)
    row = stored.agg(F.max("report_id").alias("id"), F.max_by("report_end", "report_id").alias("end")).first()
    if row is None or row["id"] is None:
        return 0, to_datetime(EPOCH_START)
    return int(row["id"]), row["end"]


def report_since_last(spark: SparkSession, log: DataFrame, archive: str, now: str | dt.datetime) -> DataFrame:
    """Count changes since the last archived report up to ``now`` and archive the new report.

    The archive row is appended by one single-task write, so a failed run
    archives nothing and the next run covers the same window again.
    """
    last_id, start = last_report(spark, archive)
    end = to_datetime(now)
    counts = change_counts(log, start, end)
    html = render_html(counts, start)
    record = html.select(
        F.lit(last_id + 1).cast("bigint").alias("report_id"),
        ts_lit(end).alias("report_date"),
        ts_lit(start).alias("report_start"),
        ts_lit(end).alias("report_end"),
        F.col("report_html").alias("report_content"),
    )
    record.coalesce(1).write.mode("append").parquet(archive)
    return counts.orderBy("_order").select("table_name", "inserts", "updates", "deletes", ts_lit(start).alias("report_start"), ts_lit(end).alias("report_end"))


def change_report_since_last(spark: SparkSession, base: str, archive: str, now: str | dt.datetime) -> DataFrame:
    """Report on the shop log since the previous report stored in ``archive``."""
    return report_since_last(spark, read_table(spark, base, "audit_log"), archive, now)
