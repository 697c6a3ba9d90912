"""Jobs over the raw shop audit log: ingest, decode, data-quality checks and activity.

The raw log arrives with mixed-case table names, junk keys, junk payloads,
repeated deliveries and late rows.  ``ingest_audit_log`` turns it into a
clean log partitioned by table and day plus a quarantine; the other jobs
answer questions directly over the raw log with the same validation rules.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.functions.time import ts_lit
from tabwright.operators.relational import top_n_per_group
from tabwright.operators.running import with_prior_max
from tabwright.operators.sequence import BUCKET, time_bucket
from tabwright.plans.shop_tables import CUSTOMERS, ORDER_ITEMS, ORDERS, SHOP_TABLES, TABLE_ORDER, ShopTable, decoded_entries, typed_values, valid_entries, with_entry_checks, with_payload_parts
from tabwright.session import fresh_run_path, store_path
from tabwright.sources.day_log import DayLog
from tabwright.sources.schemas import AUDIT_LOG, CLEAN_AUDIT_LOG, QUARANTINE
from tabwright.sources.tables import TableStore, read_table

CLEAN_COLUMNS = ["audit_id", "table_name", "pk", "operation_type", "changed_data", "change_time", "change_date"]

# Example purge point for the job entry point.
DEFAULT_PURGE_TIME = "2025-04-01 00:00:00"


# --------------------------------------------------------------------------- ingest


def ingest_reason() -> F.Column:
    """First failed validity rule of a checked log row, or null for a valid row."""
    return (
        F.when(~F.col("_table_ok"), F.lit("unknown table"))
        .when(~F.col("_op_ok"), F.lit("bad operation"))
        .when(~F.col("_pk_ok"), F.lit("bad key"))
        .when(F.col("changed_data").isNull(), F.lit("missing payload"))
        .when(F.col("change_time").isNull(), F.lit("missing change time"))
    )


def split_log(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantine)``: valid rows once per audit id, invalid rows once per copy with a reason."""
    checked = with_entry_checks(log).withColumn("reason", ingest_reason())
    clean = (
        checked.where(F.col("reason").isNull())
        .select(
            "audit_id",
            F.col("t_name").alias("table_name"),
            "pk",
            "operation_type",
            "changed_data",
            "change_time",
            F.to_date("change_time").alias("change_date"),
        )
        .distinct()
    )
    quarantine = checked.where(F.col("reason").isNotNull()).select(*AUDIT_LOG.fieldNames(), "reason")
    return clean, quarantine


def write_clean_log(clean: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Store the clean log partitioned by table and day; overwrite replaces the whole log."""
    # Range-partitioning on the folder columns gives each task a contiguous slice:
    # a busy day is split over several tasks, quiet days share one, and no task
    # opens a file in every folder.
    laid_out = clean.select(*CLEAN_AUDIT_LOG.fieldNames()).repartitionByRange("table_name", "change_date", "audit_id")
    writer = laid_out.write.mode(mode).option("partitionOverwriteMode", "static")
    writer.partitionBy("table_name", "change_date").parquet(path)


def read_clean_log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CLEAN_AUDIT_LOG).parquet(path).select(*CLEAN_COLUMNS)


def ingest_audit_log(spark: SparkSession, base: str, clean_path: str | None = None, quarantine_path: str | None = None) -> DataFrame:
    """Validate the raw log, quarantine bad rows, store the clean log by table and day.

    Rerunning replaces both outputs, so the same input always leaves the same rows.
    """
    clean_path = clean_path or store_path(spark, "audit", "clean_log")
    quarantine_path = quarantine_path or store_path(spark, "audit", "quarantine")
    clean, quarantine = split_log(read_table(spark, base, "audit_log"))
    write_clean_log(clean, clean_path)
    quarantine.write.mode("overwrite").parquet(quarantine_path)
    return read_clean_log(spark, clean_path)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(QUARANTINE).parquet(path)


# --------------------------------------------------------------------------- decode


def decode_audit(log: DataFrame, table: ShopTable) -> DataFrame:
    """Typed image columns of every decodable entry of ``table``."""
    entries = decoded_entries(log, table)
    return entries.select("audit_id", table.key, F.col("op").alias("operation_type"), "change_time", *table.labels)


def decode_customer_audit(spark: SparkSession, base: str) -> DataFrame:
    """Customer log entries parsed back into typed customer columns."""
    return decode_audit(read_table(spark, base, "audit_log"), CUSTOMERS)


def decode_order_audit(spark: SparkSession, base: str) -> DataFrame:
    """Order log entries parsed back into typed order columns; comments keep commas and ``amount=``."""
    return decode_audit(read_table(spark, base, "audit_log"), ORDERS)


def decode_item_audit(spark: SparkSession, base: str) -> DataFrame:
    """Order-item log entries parsed back into typed item columns."""
    return decode_audit(read_table(spark, base, "audit_log"), ORDER_ITEMS)


def payload_errors(log: DataFrame) -> DataFrame:
    """Entries of the shop tables whose key or payload cannot be decoded, with the first failed check."""
    checked = with_entry_checks(log).where(F.col("_table_ok"))
    rows = checked.select("audit_id", "t_name", "pk_value", "operation_type", "changed_data", "_op_ok", "_pk_ok").distinct()
    rows = with_payload_parts(rows, F.col("t_name"))
    labels_ok, parses_ok = None, None
    for name in TABLE_ORDER:
        _, has, parses = typed_values(SHOP_TABLES[name])
        is_table = F.col("t_name") == name
        labels_ok = F.when(is_table, has) if labels_ok is None else labels_ok.when(is_table, has)
        parses_ok = F.when(is_table, parses) if parses_ok is None else parses_ok.when(is_table, parses)
    reason = (
        F.when(~F.col("_op_ok"), F.lit("bad operation"))
        .when(~F.col("_pk_ok"), F.lit("bad key"))
        .when(F.col("changed_data").isNull(), F.lit("missing payload"))
        .when(~labels_ok, F.lit("missing label"))
        .when(~parses_ok, F.lit("unparsable value"))
    )
    flagged = rows.select("audit_id", F.col("t_name").alias("table_name"), "pk_value", "operation_type", reason.alias("reason"))
    # Kept through a zero-or-one element explode so the reason is computed once per row.
    listed = flagged.select(F.explode(F.when(F.col("reason").isNotNull(), F.array(F.struct(*[F.col(c) for c in flagged.columns])))).alias("_e"))
    return listed.select("_e.*")


def audit_payload_errors(spark: SparkSession, base: str) -> DataFrame:
    """Shop log entries to repair or quarantine because their key or payload does not decode."""
    return payload_errors(read_table(spark, base, "audit_log"))


# --------------------------------------------------------------------------- data quality


def duplicate_entries(log: DataFrame) -> DataFrame:
    """Audit ids that are null or held by several rows, with copy counts and whether the copies agree.

    Counting is a map-side combined aggregate on the id alone; only the rows
    of repeated ids are compared column by column.
    """
    counts = log.groupBy("audit_id").agg(F.count(F.lit(1)).alias("copies"))
    repeated = counts.where(F.col("audit_id").isNull() | (F.col("copies") > 1))
    rows = log.join(repeated.select(F.col("audit_id").alias("_rid")), F.col("audit_id").eqNullSafe(F.col("_rid")), "left_semi")
    variants = rows.distinct().groupBy("audit_id").agg(F.count(F.lit(1)).alias("_variants"))
    joined = repeated.join(variants, repeated["audit_id"].eqNullSafe(variants["audit_id"]), "left")
    return joined.select(repeated["audit_id"], F.col("copies").cast("bigint"), (F.col("_variants") == 1).alias("identical"))


def duplicate_audit_entries(spark: SparkSession, base: str) -> DataFrame:
    """Primary-key check on the raw log: null and repeated audit ids."""
    return duplicate_entries(read_table(spark, base, "audit_log"))


def late_entries(log: DataFrame) -> DataFrame:
    """Entries whose change time is earlier than that of some entry with a smaller audit id."""
    rows = log.where(F.col("audit_id").isNotNull() & F.col("change_time").isNotNull()).select("audit_id", "table_name", "change_time").distinct()
    with_prior = with_prior_max(rows, "audit_id", "change_time", "prior_max")
    late = with_prior.where(F.col("change_time") < F.col("prior_max"))
    lateness = F.timestamp_diff("MICROSECOND", F.col("change_time"), F.col("prior_max"))
    return late.select("audit_id", "table_name", "change_time", "prior_max", lateness.cast("bigint").alias("lateness_us"))


def late_audit_entries(spark: SparkSession, base: str) -> DataFrame:
    """Log rows that arrived after rows describing later changes."""
    return late_entries(read_table(spark, base, "audit_log"))


def purge_after(log: DataFrame, t: str | dt.datetime) -> DataFrame:
    """Rows with change time at most ``t`` (or null), copies and invalid rows kept."""
    return log.where(F.col("change_time").isNull() | (F.col("change_time") <= ts_lit(t)))


def purge_audit_after(spark: SparkSession, base: str, t: str | dt.datetime = DEFAULT_PURGE_TIME, store: TableStore | None = None) -> DataFrame:
    """Rewrite the stored log without entries later than ``t`` and return what is kept.

    With a ``store`` that holds the log already, only the day of ``t`` is written;
    otherwise the log in ``base`` is stored by days first.
    """
    stored = DayLog(store or TableStore(spark, fresh_run_path(spark, "purge")), "audit_log_days", AUDIT_LOG)
    if not stored.folders():
        stored.load(read_table(spark, base, "audit_log"))
    stored.purge_after(t)
    return stored.read()


# --------------------------------------------------------------------------- activity


def activity_by_day(log: DataFrame) -> DataFrame:
    """Changes and distinct keys per day, table and operation."""
    entries = valid_entries(log, need_time=True, columns=["audit_id", "t_name", "pk", "operation_type", "change_time"])
    return entries.groupBy(F.to_date("change_time").alias("change_date"), F.col("t_name").alias("table_name"), "operation_type").agg(
        F.count(F.lit(1)).alias("changes"), F.count_distinct("pk").alias("distinct_keys")
    )


def audit_activity_by_day(spark: SparkSession, base: str) -> DataFrame:
    """How the shop tables change over time: valid changes per day, table and operation."""
    return activity_by_day(read_table(spark, base, "audit_log"))


def key_history(log: DataFrame) -> DataFrame:
    """Each logged key's operations as one ordered string, with its first and last change.

    The string is built per hour first and the hourly pieces are then joined
    in order, so a key with a huge history is never sorted in one task.
    """
    entries = valid_entries(log, need_time=True, columns=["audit_id", "t_name", "pk", "operation_type", "change_time"]).withColumn(BUCKET, time_bucket("change_time"))
    items = F.array_sort(F.collect_list(F.struct("change_time", "audit_id", "operation_type")))
    pieces = entries.groupBy("t_name", "pk", BUCKET).agg(
        F.array_join(F.transform(items, lambda x: x["operation_type"]), "").alias("_piece"),
        F.count(F.lit(1)).alias("_n"),
        F.min("change_time").alias("_first"),
        F.max("change_time").alias("_last"),
    )
    ordered = F.array_sort(F.collect_list(F.struct(BUCKET, "_piece")))
    return pieces.groupBy(F.col("t_name").alias("table_name"), "pk").agg(
        F.array_join(F.transform(ordered, lambda x: x["_piece"]), "").alias("ops"),
        F.sum("_n").cast("bigint").alias("entries"),
        F.min("_first").alias("first_change"),
        F.max("_last").alias("last_change"),
    )


def key_change_history(spark: SparkSession, base: str) -> DataFrame:
    """Operation sequence (for example ``IUUD``) of every logged key."""
    return key_history(read_table(spark, base, "audit_log"))


def most_changed(log: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` keys with the most entries per table, ties to the smaller key.

    Counting is map-side combined, and the rank filter runs as a group limit
    before the shuffle, so each task sends at most ``n`` keys per table.
    """
    counts = valid_entries(log, columns=["audit_id", "t_name", "pk"]).groupBy(F.col("t_name").alias("table_name"), "pk").agg(F.count(F.lit(1)).alias("changes"))
    ranked = top_n_per_group(counts, ["table_name"], [F.col("changes").desc(), F.col("pk").asc()], n)
    return ranked.select("table_name", F.col("rank").cast("int"), "pk", "changes")


def most_changed_keys(spark: SparkSession, base: str) -> DataFrame:
    """Top ten most frequently changed keys of each shop table."""
    return most_changed(read_table(spark, base, "audit_log"))


def approx_changed_keys(log: DataFrame, log2_size: int = 14) -> DataFrame:
    """Estimate of distinct changed keys per day and table from one sketch per group.

    The sketches are exact for small groups and err by about 1% in large ones.
    They are merged map-side, so a group costs one sketch per task, and copies of
    an entry cannot change a distinct count.
    """
    checked = with_entry_checks(log).where(F.col("_table_ok") & F.col("_op_ok") & F.col("_pk_ok") & F.col("change_time").isNotNull())
    sketch = F.hll_sketch_estimate(F.hll_sketch_agg("pk", log2_size)).cast("double")
    return checked.groupBy(F.to_date("change_time").alias("change_date"), F.col("t_name").alias("table_name")).agg(sketch.alias("approx_keys"))


def approx_distinct_changed_keys_per_day(spark: SparkSession, base: str) -> DataFrame:
    """Cheap estimate of how many keys of each shop table changed per day."""
    return approx_changed_keys(read_table(spark, base, "audit_log"))


def quarantine_summary(log: DataFrame) -> DataFrame:
    """Invalid log rows per normalised table name and first failed rule, copies counted as received."""
    _, quarantine = split_log(log)
    return quarantine.groupBy(F.upper(F.trim("table_name")).alias("table_name"), "reason").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("audit_id").alias("distinct_ids")
    )


def audit_quarantine_summary(spark: SparkSession, base: str) -> DataFrame:
    """What the ingest would quarantine, and why: rows per table and reason, to watch log quality."""
    return quarantine_summary(read_table(spark, base, "audit_log"))
