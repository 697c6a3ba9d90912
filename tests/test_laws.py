"""Laws the jobs must keep, checked on the regular tables, plus small worked examples."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tabwright.functions.time import resolve_target
from tabwright.plans import audit, reports, shop, staff, students
from tabwright.plans.shop_tables import CUSTOMERS, valid_entries
from tabwright.sources.tables import TableStore, read_table


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_students_as_of_equals_undo_one_microsecond_later(spark, sf001):
    t = dt.datetime(2025, 4, 1)
    assert rows(students.students_as_of(spark, sf001, t)) == rows(students.undo_students_to(spark, sf001, t + dt.timedelta(microseconds=1)))


def test_restore_after_last_entry_returns_current_rows(spark, sf001):
    late = "2030-01-01 00:00:00"
    assert rows(shop.restore_customers_as_of(spark, sf001, late)) == rows(read_table(spark, sf001, "shop_customers"))
    assert rows(students.students_as_of(spark, sf001, late)) == rows(read_table(spark, sf001, "students").select("id", "name", "group_id"))


def test_version_valid_at_t_equals_restore(spark, sf001):
    t = dt.datetime(2025, 3, 15, 12)
    versions = shop.customer_version_history(spark, sf001)
    lit = F.lit(t).cast("timestamp_ntz")
    valid = versions.where((F.col("valid_from").isNull() | (F.col("valid_from") <= lit)) & (F.col("valid_to").isNull() | (F.col("valid_to") > lit)))
    restored = shop.restore_customers_as_of(spark, sf001, t)
    # A key whose first entry is an insert after t has no version valid at t.
    assert rows(valid.select("customer_id", *CUSTOMERS.labels)) == rows(restored)


def test_change_report_windows_add_up(spark, sf001):
    a, b, c = "2025-02-01 00:00:00", "2025-04-01 00:00:00", "2025-06-01 00:00:00"
    first = {r.table_name: r for r in reports.change_report(spark, sf001, a, b).collect()}
    second = {r.table_name: r for r in reports.change_report(spark, sf001, b, c).collect()}
    whole = {r.table_name: r for r in reports.change_report(spark, sf001, a, c).collect()}
    for name, r in whole.items():
        assert r.inserts == first[name].inserts + second[name].inserts
        assert r.deletes == first[name].deletes + second[name].deletes


def test_purge_is_idempotent(spark, sf001, scratch):
    log = read_table(spark, sf001, "audit_log")
    once = audit.purge_after(log, "2025-04-01 00:00:00")
    assert rows(audit.purge_after(once, "2025-04-01 00:00:00")) == rows(once)
    assert audit.purge_after(log, "2030-01-01 00:00:00").count() == log.count()


def test_late_entries_law(spark, sf001):
    late = audit.late_audit_entries(spark, sf001)
    assert late.where(F.col("lateness_us") <= 0).count() == 0


def test_maintained_counts_equal_recount_of_deltas(spark, sf001, scratch):
    store = TableStore(spark, str(scratch / "school"))
    updated = {r.id: r.c_val for r in students.maintain_group_counts(spark, sf001, store=store).collect()}
    groups = {r.id: r.c_val for r in read_table(spark, sf001, "study_groups").collect()}
    net = {r.group_id: r.delta for r in students.group_net_change(read_table(spark, sf001, "student_log")).collect()}
    for gid, stored in groups.items():
        assert updated[gid] == (None if stored is None else stored + net.get(gid, 0))


def test_encoded_student_payload_decodes_to_its_image(spark, sf001):
    encoded = students.encode_student_log_as_audit(spark, sf001)
    log = read_table(spark, sf001, "student_log")
    joined = encoded.join(log, encoded.audit_id == log.log_id)
    is_insert = F.col("action_type") == "INSERT"
    name = F.nullif(F.regexp_extract("changed_data", "(?s)^name=(.*), group_id=(.*)$", 1), F.lit(""))
    group = F.nullif(F.regexp_extract("changed_data", "(?s)^name=(.*), group_id=(.*)$", 2), F.lit("")).cast("bigint")
    want_name = F.when(is_insert, F.col("new_name")).otherwise(F.col("old_name"))
    want_group = F.when(is_insert, F.col("new_group_id")).otherwise(F.col("old_group_id"))
    bad = joined.where(~(F.nullif(want_name, F.lit("")).eqNullSafe(name) & want_group.eqNullSafe(group)))
    assert bad.count() == 0


def test_offset_targets():
    assert resolve_target("2025-07-01 00:00:00", offset_ms=7_776_000_000) == dt.datetime(2025, 4, 2)
    assert resolve_target("2025-07-01 00:00:00", offset_ms=1) == dt.datetime(2025, 6, 30, 23, 59, 59, 999000)
    assert resolve_target("2025-07-01 00:00:00", explicit="2025-05-05 05:05:05", offset_ms=1) == dt.datetime(2025, 5, 5, 5, 5, 5)
    try:
        resolve_target("2025-07-01 00:00:00")
    except ValueError:
        pass
    else:
        raise AssertionError("a restore without time or offset must fail")


def test_render_report_format(spark):
    counts = spark.createDataFrame(
        [("CUSTOMERS", 0, 7, 0, 3), ("ORDERS", 1, 0, 12, 5), ("ORDER_ITEMS", 2, 41, 2, 0)], "table_name string, _order int, inserts bigint, updates bigint, deletes bigint"
    )
    html = reports.render_html(counts, "2024-11-17 06:05:04").first()[0]
    assert html == (
        '<html><head><title>Change report</title></head><body><h1>Change report from 2024-11-17 06:05:04</h1>'
        '<table border="1" cellspacing="0" cellpadding="4"><tr><th>Table</th><th>INSERT</th><th>UPDATE</th><th>DELETE</th></tr>'
        "<tr><td>CUSTOMERS</td><td>7</td><td>0</td><td>3</td></tr><tr><td>ORDERS</td><td>0</td><td>12</td><td>5</td></tr>"
        "<tr><td>ORDER_ITEMS</td><td>41</td><td>2</td><td>0</td></tr></table></body></html>"
    )


def test_report_archive_windows_are_adjacent(spark, sf001, scratch):
    archive = str(scratch / "archive")
    first = reports.change_report_since_last(spark, sf001, archive, "2025-04-01 00:00:00").collect()
    second = reports.change_report_since_last(spark, sf001, archive, "2025-07-01 00:00:00").collect()
    assert first[0].report_start == dt.datetime(1900, 1, 1) and second[0].report_start == dt.datetime(2025, 4, 1)
    stored = spark.read.parquet(archive).orderBy("report_id").collect()
    assert [r.report_id for r in stored] == [1, 2]
    whole = {r.table_name: r.inserts for r in reports.change_report(spark, sf001, "1900-01-01 00:00:00", "2025-07-01 00:00:00").collect()}
    assert {r.table_name: r.inserts for r in first} == {k: v - {r.table_name: r.inserts for r in second}[k] for k, v in whole.items()}


def test_staff_request_sequence(spark, scratch):
    """The worked example of the request interface: select, IN subquery, insert, update, delete, group."""
    base = scratch / "staff"
    # Small department and employee rows made up for the test.
    spark.createDataFrame([(40, "Harbour"), (50, "Orchard"), (60, "Quarry")], "dept_id bigint, dept_name string").write.parquet(str(base / "departments.parquet"))
    employees = spark.createDataFrame(
        [
            (11, "Tova", Decimal("3100"), 50, None),
            (12, "Ilk", Decimal("1750"), 40, None),
            (13, "Brann", Decimal("640"), 60, None),
            (14, "Sefi", Decimal("1100"), 50, None),
            (15, "Ode", Decimal("980"), 40, None),
        ],
        "emp_id bigint, emp_name string, salary decimal(18,2), dept_id bigint, hired_at timestamp_ntz",
    )
    employees.write.parquet(str(base / "employees.parquet"))
    assert sorted(r.emp_id for r in staff.select_department_salaries(spark, str(base)).collect()) == [11, 12, 14]
    assert sorted(r.emp_id for r in staff.select_with_in_subquery(spark, str(base)).collect()) == [12, 14]
    store = TableStore(spark, str(scratch / "store"))
    request = spark.createDataFrame([(1, "Lumo", Decimal("1240"), 40)], "_position int, emp_name string, salary decimal(18,2), dept_id bigint")
    inserted, n = staff.insert_employees(spark, read_table(spark, str(base), "employees"), request, "2025-07-01 00:00:00", store)
    assert n == 1 and inserted.first().emp_id == 16
    current = store.read("employees")
    raised, hits = staff.raise_salaries(current, 40, 1500, 10)
    assert sorted((r.emp_id, r.new_salary) for r in hits.collect()) == [(15, Decimal("1078.00")), (16, Decimal("1364.00"))]
    remaining, deleted = staff.delete_salaries(raised, 1100, 60)
    assert [r.emp_id for r in deleted.collect()] == [13]
    path = store.write_version(remaining, "employees")
    store.commit({"employees": path})
    summary_base = scratch / "summary"
    store.read("employees").write.parquet(str(summary_base / "employees.parquet"))
    read_table(spark, str(base), "departments").write.parquet(str(summary_base / "departments.parquet"))
    summary = {r.dept_name: (r.total_salary, r.avg_salary) for r in staff.department_salary_summary(spark, str(summary_base)).collect()}
    assert summary == {"Harbour": (Decimal("4192.00"), 4192 / 3), "Orchard": (Decimal("4200.00"), 2100.0)}


def test_jobs_on_the_clean_log_equal_jobs_on_the_raw_log(spark, sf001, scratch):
    raw = read_table(spark, sf001, "audit_log")
    clean_path = str(scratch / "clean")
    clean, _ = audit.split_log(raw)
    audit.write_clean_log(clean, clean_path)
    stored = audit.read_clean_log(spark, clean_path)
    # The change report also counts entries with a faulty key, which only the raw log has.
    with pytest.raises(ValueError):
        reports.change_counts(stored, "2025-01-01 00:00:00")
    assert rows(audit.key_history(stored)) == rows(audit.key_history(raw))
    assert rows(audit.activity_by_day(stored)) == rows(audit.activity_by_day(raw))
    assert rows(audit.decode_audit(stored, CUSTOMERS)) == rows(audit.decode_audit(raw, CUSTOMERS).where(F.col("change_time").isNotNull()))


def test_approx_quantiles_meet_the_rank_bound(spark, sf001):
    import math

    amounts = sorted(float(r.amount) for r in read_table(spark, sf001, "shop_orders").where(F.col("amount").isNotNull()).collect())
    n = len(amounts)
    for r in shop.approx_amount_quantiles(spark, sf001).collect():
        below = sum(1 for a in amounts if a <= r.amount)
        above = sum(1 for a in amounts if a >= r.amount)
        assert below >= math.floor((r.quantile - 0.01) * n) and above >= math.floor((1 - r.quantile - 0.01) * n)


def test_approx_distinct_keys_within_five_percent(spark, sf001):
    exact = {
        (r.change_date, r.table_name): r.n
        for r in valid_entries(read_table(spark, sf001, "audit_log"), need_time=True)
        .groupBy(F.to_date("change_time").alias("change_date"), F.col("t_name").alias("table_name"))
        .agg(F.count_distinct("pk").alias("n"))
        .collect()
    }
    approx = {(r.change_date, r.table_name): r.approx_keys for r in audit.approx_distinct_changed_keys_per_day(spark, sf001).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
