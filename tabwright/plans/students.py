"""Jobs over students, study groups and the typed student change log.

The student log keeps both row images (``old_*`` and ``new_*``), so undo and
point-in-time snapshots read the *old* image of a key's first entry after
the target time.  Group counters are maintained from signed deltas, which is
an order-independent sum and therefore safe to compute in parallel.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.functions.text import encode_payload, integer_text
from tabwright.functions.time import resolve_target, ts_lit
from tabwright.operators.history import capture_changes, group_deltas, restore_as_of
from tabwright.operators.integrity import unique_violations
from tabwright.operators.keys import assign_sequence, max_key
from tabwright.session import fresh_run_path, store_path
from tabwright.sources.schemas import SCHEMAS
from tabwright.sources.tables import TableStore, current_paths, read_current, read_table

# Example parameters for the job entry points.
DEFAULT_AS_OF = "2025-04-01 00:00:00"
DEFAULT_NOW = "2025-07-01 00:00:00"
DEFAULT_OFFSET = dt.timedelta(days=30)
DEFAULT_WINDOW = ("2025-01-01 00:00:00", "2025-07-01 00:00:00")
DEFAULT_CASCADE_PREFIX = "HIS-"
DEFAULT_USER = "TABWRIGHT"

STUDENT_COLUMNS = ["id", "name", "group_id"]


def op_letter(action: Column) -> Column:
    return F.when(action == "INSERT", F.lit("I")).when(action == "UPDATE", F.lit("U")).when(action == "DELETE", F.lit("D"))


def student_entries(log: DataFrame) -> DataFrame:
    """The log as before-image entries: key, time, id, op and the old row image.

    An insert is keyed by its new id; updates and deletes by their old id.
    """
    kind = F.col("action_type")
    return log.select(
        F.when(kind == "INSERT", F.col("new_id")).otherwise(F.col("old_id")).alias("id"),
        "action_time",
        "log_id",
        op_letter(kind).alias("op"),
        F.col("old_name").alias("name"),
        F.col("old_group_id").alias("group_id"),
    ).where(F.col("id").isNotNull() & F.col("op").isNotNull())


def students_at(students: DataFrame, log: DataFrame, t: str | dt.datetime, inclusive: bool) -> DataFrame:
    """Students at ``t``: with ``inclusive`` the changes made at ``t`` are undone as well."""
    return restore_as_of(students.select(*STUDENT_COLUMNS), student_entries(log), "id", "action_time", "log_id", ts_lit(t), op_col="op", inclusive=inclusive)


def undo_students_to(spark: SparkSession, base: str, t: str | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Undo every student change made at or after ``t``: the table just before ``t``."""
    return students_at(read_table(spark, base, "students"), read_table(spark, base, "student_log"), t, inclusive=True)


def students_as_of(spark: SparkSession, base: str, t: str | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The students table as it stood at ``t``, changes made exactly at ``t`` included."""
    return students_at(read_table(spark, base, "students"), read_table(spark, base, "student_log"), t, inclusive=False)


def restore_students_by_offset(
    spark: SparkSession,
    base: str,
    now: str | dt.datetime = DEFAULT_NOW,
    p_time: str | dt.datetime | None = None,
    p_offset: dt.timedelta | None = DEFAULT_OFFSET,
    store: TableStore | None = None,
) -> DataFrame:
    """Restore students to ``p_time``, or to ``now - p_offset``, and store the result as a new version."""
    target = resolve_target(now, explicit=p_time, offset=p_offset)
    restored = students_at(read_table(spark, base, "students"), read_table(spark, base, "student_log"), target, inclusive=True)
    store = store or TableStore(spark, store_path(spark, "school"))
    return store.replace(restored, "students")


def student_group_deltas(log: DataFrame) -> DataFrame:
    return group_deltas(log, "action_type", "old_group_id", "new_group_id", "INSERT", "UPDATE", "DELETE")


def apply_group_deltas(groups: DataFrame, deltas: DataFrame) -> DataFrame:
    """Add summed deltas to each group's stored counter; unknown groups are ignored, null stays null."""
    sums = deltas.groupBy("group_id").agg(F.sum("delta").alias("_delta"))
    joined = groups.join(sums, groups["id"] == sums["group_id"], "left")
    return joined.select("id", "name", (F.col("c_val") + F.coalesce("_delta", F.lit(0))).cast("bigint").alias("c_val"))


def maintain_group_counts(
    spark: SparkSession, base: str, start: str | dt.datetime = DEFAULT_WINDOW[0], end: str | dt.datetime = DEFAULT_WINDOW[1], store: TableStore | None = None
) -> DataFrame:
    """Bring every group's stored student counter up to date with the changes in ``[start, end)``."""
    log = read_table(spark, base, "student_log")
    window = log.where((F.col("action_time") >= ts_lit(start)) & (F.col("action_time") < ts_lit(end)))
    updated = apply_group_deltas(read_table(spark, base, "study_groups"), student_group_deltas(window))
    store = store or TableStore(spark, store_path(spark, "school"))
    return store.replace(updated, "study_groups")


def group_net_change(log: DataFrame) -> DataFrame:
    """Net student change per group id over a whole log (zero sums kept)."""
    return student_group_deltas(log).groupBy("group_id").agg(F.sum("delta").cast("bigint").alias("delta"))


def encode_student_audit(log: DataFrame) -> DataFrame:
    """The typed student log in the shared text audit-log form (before-image rule)."""
    kind = F.col("action_type")
    is_insert = kind == "INSERT"
    name = F.when(is_insert, F.col("new_name")).otherwise(F.col("old_name"))
    group = F.when(is_insert, F.col("new_group_id")).otherwise(F.col("old_group_id"))
    return log.select(
        F.col("log_id").alias("audit_id"),
        F.lit("STUDENTS").alias("table_name"),
        integer_text(F.when(is_insert, F.col("new_id")).otherwise(F.col("old_id"))).alias("pk_value"),
        encode_payload([("name", name), ("group_id", integer_text(group))]).alias("changed_data"),
        op_letter(kind).alias("operation_type"),
        F.col("action_time").alias("change_time"),
    )


def encode_student_log_as_audit(spark: SparkSession, base: str) -> DataFrame:
    """Student changes written as rows of the shared text audit log."""
    return encode_student_audit(read_table(spark, base, "student_log"))


def capture_student_changes(spark: SparkSession, base: str, t: str | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Change rows that turn the students table at ``t`` into the current one."""
    students, log = read_table(spark, base, "students"), read_table(spark, base, "student_log")
    before = students_at(students, log, t, inclusive=False)
    changes = capture_changes(before, students.select(*STUDENT_COLUMNS), "id", ["name", "group_id"])
    return changes.select("id", "op", "old_name", "old_group_id", "new_name", "new_group_id")


def cascade_delete_groups(groups: DataFrame, students: DataFrame, selected: Column, change_time: Column, user: Column) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Delete the selected groups and their students.

    Returns ``(surviving_groups, surviving_students, delete_log_rows)``;
    counters of surviving groups are left as they are.
    """
    chosen = groups.where(F.coalesce(selected, F.lit(False))).select(F.col("id").alias("group_id")).distinct()
    survivors_g = groups.where(~F.coalesce(selected, F.lit(False)))
    removed = students.join(chosen, on="group_id", how="left_semi")
    survivors_s = students.join(chosen, on="group_id", how="left_anti")
    log_rows = removed.select(
        F.lit("DELETE").alias("action_type"),
        F.col("id").alias("old_id"),
        F.col("name").alias("old_name"),
        F.col("group_id").alias("old_group_id"),
        change_time.alias("action_time"),
        user.alias("user_name"),
    )
    return survivors_g, survivors_s.select(*students.columns), log_rows


def student_cascade_delete(
    spark: SparkSession,
    base: str,
    prefix: str = DEFAULT_CASCADE_PREFIX,
    now: str | dt.datetime = DEFAULT_NOW,
    user: str = DEFAULT_USER,
    store: TableStore | None = None,
) -> DataFrame:
    """Delete groups whose trimmed upper-cased name starts with ``prefix``, with their students."""
    groups, students = read_table(spark, base, "study_groups"), read_table(spark, base, "students")
    selected = F.startswith(F.upper(F.trim(F.col("name"))), F.lit(prefix.upper()))
    survivors_g, survivors_s, log_rows = cascade_delete_groups(groups, students, selected, ts_lit(now), F.lit(user))
    store = store or TableStore(spark, store_path(spark, "school"))
    paths = {"study_groups": store.write_version(survivors_g, "study_groups"), "students": store.write_version(survivors_s, "students")}
    paths["student_delete_log"] = [*store.current_paths("student_delete_log"), store.write_version(log_rows, "student_delete_log")]
    store.commit(paths, {"students_deleted": log_rows.count()})
    return log_rows.select("action_type", "old_id", "old_name", "old_group_id")


def commit_student_changes(spark: SparkSession, base: str, store: TableStore, touched: DataFrame, replaced: DataFrame, now: str | dt.datetime, user: str, based_on: int, others: dict[str, str] | None = None) -> None:
    """Replace the students whose ids are in ``touched`` by ``replaced`` and log what that changes, in one commit.

    Students missing from ``replaced`` are deleted.  The student log gains one typed entry per changed student;
    ``others`` are further table versions that become current with them.
    """
    students, log = read_current(spark, base, "students", store), read_current(spark, base, "student_log", store)
    before = students.join(touched.select("id").distinct(), "id", "left_semi")
    changes = capture_changes(before, replaced, "id", ["name", "group_id"])
    action = F.when(F.col("op") == "I", "INSERT").when(F.col("op") == "U", "UPDATE").otherwise("DELETE")
    entries = changes.select(
        action.alias("action_type"), F.when(F.col("op") != "I", F.col("id")).alias("old_id"), F.when(F.col("op") != "D", F.col("id")).alias("new_id"),
        "old_name", "new_name", "old_group_id", "new_group_id", ts_lit(now).alias("action_time"), F.lit(user).alias("user_name"), "id",
    )
    numbered = assign_sequence(entries, ["id"], max_key(log, "log_id"), "log_id").select(*SCHEMAS["student_log"].fieldNames())
    rows = students.join(touched.select("id").distinct(), "id", "left_anti").select(*STUDENT_COLUMNS).unionByName(replaced.select(*STUDENT_COLUMNS))
    versions = {"students": store.write_version(rows, "students"), "student_log": [*current_paths(base, "student_log", store), store.write_version(numbered, "student_log")]}
    store.commit(versions | (others or {}), based_on=based_on)


def undo_of_user(students: DataFrame, log: DataFrame, user: str, since: str | dt.datetime) -> DataFrame:
    """What becomes of each student that ``user`` changed since a time, if those changes are undone.

    From the user's first entry on everything is undone, unless somebody else changed the student later.
    """
    theirs = F.coalesce(F.upper(F.trim("user_name")) == user.strip().upper(), F.lit(False))
    entries = student_entries(log.where("action_time is not null")).join(log.select("log_id", theirs.alias("theirs")), "log_id")
    at = F.struct("action_time", "log_id")
    per_student = entries.groupBy("id").agg(
        F.min(F.when(F.col("theirs") & (F.col("action_time") >= ts_lit(since)), F.struct("action_time", "log_id", "op", "name", "group_id"))).alias("first"),
        F.max(F.when(~F.col("theirs"), at)).alias("other"),
    ).where("first is not null")
    follows = F.coalesce(F.col("other") > F.struct("first.action_time", "first.log_id"), F.lit(False))
    outcome = F.when(follows, "CONFLICT").when(F.col("first.op") == "I", "REMOVED").otherwise("RESTORED")
    joined = per_student.withColumn("outcome", outcome).join(students.select("id", F.col("name").alias("_name"), F.col("group_id").alias("_group")), "id", "left")
    value = lambda now, before: F.when(F.col("outcome") == "CONFLICT", F.col(now)).when(F.col("outcome") == "RESTORED", F.col(before))
    return joined.select("id", "outcome", value("_name", "first.name").alias("name"), value("_group", "first.group_id").alias("group_id"))


def undo_user_changes(spark: SparkSession, base: str, user: str = "batch_sync", since: str | dt.datetime = "2025-06-01 00:00:00", now: str | dt.datetime = DEFAULT_NOW, store: TableStore | None = None) -> DataFrame:
    """Undo what one database user did to the students since a time, keeping what others changed afterwards."""
    store = store or TableStore(spark, fresh_run_path(spark, "school"))
    begun = store.last_commit()
    # The result is read again after the commit has changed the tables that it comes from.
    outcome = undo_of_user(read_current(spark, base, "students", store), read_current(spark, base, "student_log", store), user, since)
    stored = spark.read.schema(outcome.schema).parquet(store.write_version(outcome, "undone"))
    undone = stored.where("outcome != 'CONFLICT'")
    commit_student_changes(spark, base, store, undone, undone.where("outcome = 'RESTORED'"), now, DEFAULT_USER, begun)
    return stored


def merge_duplicate_groups(spark: SparkSession, base: str, now: str | dt.datetime = DEFAULT_NOW, store: TableStore | None = None) -> DataFrame:
    """Merge groups that share a name into the one with the smallest id and move their students there.

    Returns the removed groups with the group that each went into and the number of students moved.
    """
    store = store or TableStore(spark, fresh_run_path(spark, "school"))
    begun = store.last_commit()
    groups, students = read_current(spark, base, "study_groups", store), read_current(spark, base, "students", store)
    kept = groups.where("name is not null").groupBy("name").agg(F.min("id").alias("kept_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    sizes = students.groupBy(F.col("group_id").alias("id")).agg(F.count("*").alias("students"))
    removed = groups.join(kept, "name").where("id != kept_id").join(sizes, "id", "left").select("id", "name", "kept_id", F.coalesce("students", F.lit(0)).cast("bigint").alias("students"))
    stored = spark.read.schema(removed.schema).parquet(store.write_version(removed, "merged_groups"))

    gained = stored.groupBy(F.col("kept_id").alias("id")).agg(F.sum("students").alias("gained"))
    left = groups.join(stored.select("id"), "id", "left_anti").join(gained, "id", "left").select("id", "name", (F.col("c_val") + F.coalesce("gained", F.lit(0))).cast("bigint").alias("c_val"))
    moved = students.join(stored.select(F.col("id").alias("group_id"), "kept_id"), "group_id").select("id", "name", F.col("kept_id").alias("group_id"))
    commit_student_changes(spark, base, store, moved, moved, now, DEFAULT_USER, begun, {"study_groups": store.write_version(left, "study_groups")})
    return stored


def group_name_violations(spark: SparkSession, base: str) -> DataFrame:
    """Group names held by more than one group (exact comparison), with the groups' ids."""
    found = unique_violations(read_table(spark, base, "study_groups"), ["name"], "id")
    return found.select("name", F.col("copies").cast("bigint"), "ids")


def student_group_moves(spark: SparkSession, base: str) -> DataFrame:
    """How often students moved between each pair of groups, no-group included."""
    log = read_table(spark, base, "student_log")
    moves = log.where((F.col("action_type") == "UPDATE") & ~F.col("old_group_id").eqNullSafe(F.col("new_group_id")))
    return moves.groupBy(F.col("old_group_id").alias("from_group_id"), F.col("new_group_id").alias("to_group_id")).agg(F.count(F.lit(1)).alias("moves"))


def user_activity(spark: SparkSession, base: str) -> DataFrame:
    """Student changes per database user (case and spaces ignored), day and action."""
    log = read_table(spark, base, "student_log")
    return log.groupBy(F.upper(F.trim("user_name")).alias("user"), F.to_date("action_time").alias("action_date"), "action_type").agg(
        F.count(F.lit(1)).alias("changes")
    )


# Example window for the change-capture job between two points in time.
DEFAULT_BETWEEN = ("2025-03-01 00:00:00", "2025-05-01 00:00:00")


def student_changes_between(spark: SparkSession, base: str, start: str | dt.datetime = DEFAULT_BETWEEN[0], end: str | dt.datetime = DEFAULT_BETWEEN[1]) -> DataFrame:
    """Change rows that turn the students table at ``start`` into the table at ``end``.

    Both snapshots come from the current rows and the log, so the net effect
    of any window can be shipped to a copy of the table that stood at ``start``.
    """
    students, log = read_table(spark, base, "students"), read_table(spark, base, "student_log")
    before = students_at(students, log, start, inclusive=False)
    after = students_at(students, log, end, inclusive=False)
    changes = capture_changes(before, after, "id", ["name", "group_id"])
    return changes.select("id", "op", "old_name", "old_group_id", "new_name", "new_group_id")


def recount_group_counts(spark: SparkSession, base: str, store: TableStore | None = None) -> DataFrame:
    """Count every group's students anew and store the groups with the true counters.

    Returns the counter as found (``stored``) beside the true one.
    """
    groups = read_table(spark, base, "study_groups")
    counts = read_table(spark, base, "students").groupBy("group_id").agg(F.count(F.lit(1)).alias("_n"))
    counted = groups.join(counts, F.col("id") == F.col("group_id"), "left").select("id", "name", F.col("c_val").alias("stored"), F.coalesce("_n", F.lit(0)).cast("bigint").alias("c_val"))
    store = store or TableStore(spark, store_path(spark, "school"))
    store.replace(counted.select("id", "name", "c_val"), "study_groups")
    return counted.select("id", "stored", "c_val")
