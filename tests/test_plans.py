"""Plan shape: built-in expressions only, filters at the scan, partial aggregation, group limits."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

from tabwright.plans import audit, reports, shop, students
from tabwright.streaming.common import not_stored_before, write_batch


def plan_of(df) -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_jobs_use_no_python_udfs(spark, sf001):
    for job in (audit.decode_order_audit, audit.audit_payload_errors, shop.restore_orders_as_of, shop.noop_updates, students.undo_students_to, reports.change_report_html):
        text = plan_of(job(spark, sf001))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "PythonUDF" not in text


def test_purge_filter_reaches_the_scan(spark, sf001):
    text = plan_of(audit.purge_after(spark.read.parquet(f"{sf001}/audit_log.parquet"), "2025-04-01 00:00:00"))
    assert "PushedFilters: [Or(IsNull(change_time)" in text or "LessThanOrEqual(change_time" in text


def test_restore_reads_only_needed_columns_and_combines_map_side(spark, sf001):
    text = plan_of(shop.restore_customers_as_of(spark, sf001))
    assert "ReadSchema: struct<customer_id:bigint,full_name:string,status_code:bigint,created_at:timestamp_ntz>" in text
    assert text.count("HashAggregate") + text.count("SortAggregate") + text.count("ObjectHashAggregate") >= 2


def test_top_keys_use_a_group_limit_before_the_shuffle(spark, sf001):
    assert "WindowGroupLimit" in plan_of(audit.most_changed_keys(spark, sf001))


def test_no_cross_or_nested_loop_joins(spark, sf001):
    import importlib

    jobs = [
        ("tabwright.plans.audit", ["late_audit_entries", "duplicate_audit_entries", "key_change_history", "audit_quarantine_summary"]),
        ("tabwright.plans.shop", ["restore_orphan_check", "customer_version_history", "customer_order_totals", "order_foreign_key_violations"]),
        ("tabwright.plans.students", ["capture_student_changes", "student_changes_between", "group_name_violations"]),
        ("tabwright.plans.staff", ["select_with_in_subquery", "department_salary_summary", "assign_employee_keys"]),
        ("tabwright.plans.schema_diff", ["dependency_cycles", "create_table_ddl", "schema_diff_summary"]),
    ]
    for module, names in jobs:
        for name in names:
            text = plan_of(getattr(importlib.import_module(module), name)(spark, sf001))
            for forbidden in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
                assert forbidden not in text, f"{name}: {forbidden}"


def test_stream_batches_read_only_their_own_days(spark, scratch):
    """Stored rows of ten days; a batch that holds two of them must filter the folders by these two."""
    days = spark.range(10).selectExpr("id as audit_id", "date_add(date'2025-01-01', cast(id as int)) as change_date")
    write_batch(days, str(scratch / "seen"), 0, ["change_date"])
    stored = spark.read.schema("audit_id bigint, change_date date, batch_id bigint").parquet(str(scratch / "seen"))
    batch = days.where("audit_id in (3, 4)").unionByName(spark.sql("select 77L as audit_id, date'2025-01-04' as change_date"))
    new = not_stored_before(batch, stored, 1, ["change_date", "audit_id"])
    assert [r.audit_id for r in new.collect()] == [77]
    filters = next(line for line in plan_of(new).splitlines() if "PartitionFilters" in line)
    assert "change_date" in filters and " IN (2025-01-04,2025-01-05)" in filters
