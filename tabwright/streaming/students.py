"""Streaming forms of the student jobs: running group counters and the shared audit log.

Group counters are a stateful sum of signed deltas per group id.  Sums do
not depend on arrival order, and the state store plus the source's file log
make each log file count exactly once across restarts.  The replica keeps the last
change of every student, deletions too, so an entry that arrives late never undoes a later one.  The audit-log
stream appends encoded rows through Spark's file sink, whose commit log
skips a batch that was already written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabwright.plans.students import encode_student_audit, student_group_deltas
from tabwright.session import fresh_run_path
from tabwright.sources.tables import TableStore
from tabwright.streaming.common import BATCH_COL, file_stream, read_if_exists, run_to_end, write_batch

DELTA_SCHEMA = T.StructType([T.StructField("group_id", T.LongType()), T.StructField("delta", T.LongType()), T.StructField(BATCH_COL, T.LongType())])


def start_group_counts(spark: SparkSession, source: str, store: str, checkpoint: str, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None):
    log = file_stream(spark, source, "student_log", file_glob, max_files_per_trigger)
    sums = student_group_deltas(log).groupBy("group_id").agg(F.sum("delta").cast("bigint").alias("delta"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, store, batch_id)

    return sums.writeStream.outputMode("update").foreachBatch(handle).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def current_group_deltas(spark: SparkSession, store: str) -> DataFrame:
    stored = read_if_exists(spark, store, DELTA_SCHEMA)
    if stored is None:
        return spark.createDataFrame([], "group_id bigint, delta bigint")
    latest = stored.withColumn("_rn", F.row_number().over(Window.partitionBy("group_id").orderBy(F.col(BATCH_COL).desc())))
    return latest.where(F.col("_rn") == 1).select("group_id", "delta")


def stream_group_counts(spark: SparkSession, base: str, run: str | None = None) -> DataFrame:
    """Running net student change per group over the student-log files in ``base``."""
    run = run or fresh_run_path(spark, "stream_group_counts")
    run_to_end(start_group_counts(spark, base, f"{run}/deltas", f"{run}/checkpoint", file_glob="student_log*.parquet"))
    return current_group_deltas(spark, f"{run}/deltas")


REPLICA = "students_replica"
#: The replica is stored in so many parts by student, and a batch rewrites only the parts of its students.
REPLICA_PARTS = 64
LAST_CHANGE = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("last", T.StructType([
        T.StructField("action_time", T.TimestampNTZType()), T.StructField("log_id", T.LongType()), T.StructField("deleted", T.BooleanType()),
        T.StructField("name", T.StringType()), T.StructField("group_id", T.LongType()),
    ]))]
)


def last_changes(log: DataFrame) -> DataFrame:
    """Each student's last change in the log by time and log id; combined map-side, so a busy student costs no task."""
    kind = F.col("action_type")
    entries = log.where(kind.isin("INSERT", "UPDATE", "DELETE")).select(
        F.when(kind == "INSERT", F.col("new_id")).otherwise(F.col("old_id")).alias("id"),
        F.struct("action_time", "log_id", (kind == "DELETE").alias("deleted"), F.col("new_name").alias("name"), F.col("new_group_id").alias("group_id")).alias("last"),
    )
    return entries.where("id is not null").groupBy("id").agg(F.max("last").alias("last"))


def merge_into_replica(batch: DataFrame, store: TableStore) -> None:
    """Bring the stored replica up to date with a batch of log entries and commit it.

    Keeping the later of two changes gives the same however entries are ordered, cut or repeated, so
    a batch that is run again after a failure changes nothing.
    """
    part = F.pmod(F.xxhash64("id"), F.lit(REPLICA_PARTS)).cast("int")
    changes = last_changes(batch).withColumn("part", part)
    touched = [r.part for r in changes.select("part").distinct().collect()]  # REPLICA_PARTS at most
    if not touched:
        return
    begun, paths = store.last_commit(), store.current_paths(REPLICA)
    stale = [p for p in paths if int(p.rsplit("=", 1)[1]) in touched]
    if stale:
        before = batch.sparkSession.read.schema(LAST_CHANGE).parquet(*stale).withColumn("part", part)
        changes = changes.unionByName(before).groupBy("part", "id").agg(F.max("last").alias("last"))
    written = store.write_version(changes, REPLICA, ["part"])
    store.commit({REPLICA: [*(p for p in paths if p not in stale), *(f"{written}/part={n}" for n in touched)]}, based_on=begun)


def read_replica(spark: SparkSession, store: TableStore) -> DataFrame:
    """The students as the entries so far leave them, with the time of each one's last change."""
    stored = store.read(REPLICA, LAST_CHANGE)
    stored = spark.createDataFrame([], LAST_CHANGE) if stored is None else stored
    return stored.where("not last.deleted").select("id", "last.name", "last.group_id", F.col("last.action_time").alias("changed_at"))


def start_student_replica(spark: SparkSession, source: str, store: TableStore, checkpoint: str, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None):
    log = file_stream(spark, source, "student_log", file_glob, max_files_per_trigger)
    return log.writeStream.foreachBatch(lambda batch, _: merge_into_replica(batch, store)).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def stream_student_replica(spark: SparkSession, base: str, run: str | None = None) -> DataFrame:
    """Keep a copy of the students table current from the student-log files in ``base``; a further run with the same ``run`` goes on."""
    run = run or fresh_run_path(spark, "stream_student_replica")
    store = TableStore(spark, f"{run}/tables")
    run_to_end(start_student_replica(spark, base, store, f"{run}/checkpoint", file_glob="student_log*.parquet"))
    return read_replica(spark, store)


def start_student_audit_log(spark: SparkSession, source: str, sink: str, checkpoint: str, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None):
    encoded = encode_student_audit(file_stream(spark, source, "student_log", file_glob, max_files_per_trigger))
    return encoded.writeStream.format("parquet").option("checkpointLocation", checkpoint).trigger(availableNow=True).start(sink)


def stream_student_audit_log(spark: SparkSession, base: str, run: str | None = None) -> DataFrame:
    """Append encoded student changes from the student-log files in ``base`` to a text audit log."""
    run = run or fresh_run_path(spark, "stream_student_audit_log")
    run_to_end(start_student_audit_log(spark, base, f"{run}/audit_log", f"{run}/checkpoint", file_glob="student_log*.parquet"))
    return spark.read.parquet(f"{run}/audit_log").select("audit_id", "table_name", "pk_value", "changed_data", "operation_type", "change_time")
