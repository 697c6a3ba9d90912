"""Changes that are committed with their log, requests that build on each other, and the replica stream."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tabwright.operators.keys import replace_by_key
from tabwright.plans import shop, staff
from tabwright.plans import students as school
from tabwright.plans.shop_tables import SHOP_TABLES
from tabwright.sources.tables import CommitConflict, TableStore, read_current, read_table
from tabwright.streaming import students
from tabwright.streaming.common import run_to_end

JUST_BEFORE = dt.datetime(2025, 6, 30, 23, 59, 59, 999999)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture(scope="module")
def small(data_root) -> str:
    return str(data_root / "sf0.001")


def test_restore_undoes_a_batch_of_changes(spark, small, scratch):
    store = TableStore(spark, str(scratch / "store"))
    before = {name: rows(read_table(spark, small, t.source)) for name, t in SHOP_TABLES.items()}
    entries = shop.apply_shop_changes(spark, small, store=store)
    assert {r[0] for r in entries.select("operation_type").distinct().collect()} == {"I", "U", "D"}
    changed = {name: rows(read_current(spark, small, t.source, store)) for name, t in SHOP_TABLES.items()}
    assert all(changed[name] != before[name] for name in SHOP_TABLES)
    restored = shop.restore_shop(spark, small, JUST_BEFORE, store=store)
    assert {name: rows(df) for name, df in restored.items()} == before
    # A rollback starts from the committed tables too, and takes the entries out of the log again.
    shop.rollback_shop(spark, small, JUST_BEFORE, store)
    assert {name: rows(read_current(spark, small, t.source, store)) for name, t in SHOP_TABLES.items()} == before
    log = read_current(spark, small, "audit_log", store)
    assert log.join(entries, "audit_id", "left_semi").count() == 0
    # A second batch finds the same rows to change as the first.
    assert shop.apply_shop_changes(spark, small, store=store).count() == entries.count()


def test_failed_batch_changes_nothing(spark, small, scratch, monkeypatch):
    store = TableStore(spark, str(scratch / "store"))
    monkeypatch.setattr(TableStore, "commit", lambda *_, **__: (_ for _ in ()).throw(OSError("no space left")))
    with pytest.raises(OSError):
        shop.apply_shop_changes(spark, small, store=store)
    assert store.last_commit() == 0 and store.current_paths("audit_log") == []


def test_only_one_of_two_commits_on_the_same_state_counts(spark, scratch):
    store = TableStore(spark, str(scratch / "store"))
    first, second = (store.write_version(spark.range(n), "t") for n in (1, 2))
    begun = store.last_commit()
    assert store.commit({"t": first}, based_on=begun) == begun + 1
    with pytest.raises(CommitConflict):
        store.commit({"t": second}, based_on=begun)
    assert store.current_path("t") == first
    store.commit({"t": [first, second]})
    assert store.read("t").count() == 3


def test_failed_request_keeps_the_version_before_it(spark, small, scratch):
    store = TableStore(spark, str(scratch / "store"))

    def fail(_):
        raise ValueError("bad request")

    with pytest.raises(ValueError):
        staff.run_staff_requests(spark, small, store, {"INSERT": staff.insert_request, "UPDATE": fail, "DELETE": staff.delete_request})
    assert store.last_note("employees")["request"] == "INSERT"
    assert read_current(spark, small, "employees", store).count() == read_table(spark, small, "employees").count() + 1
    staff.run_staff_requests(spark, small, store, {"UPDATE": staff.update_request})
    raised = read_current(spark, small, "employees", store).where(F.col("emp_name") == staff.NEW_EMPLOYEE["emp_name"])
    assert [str(r.salary) for r in raised.collect()] == ["1365.00"]


def test_products_put_back_give_the_order_items(spark, small, scratch):
    store = TableStore(spark, str(scratch / "store"))
    products = shop.build_product_table(spark, small, store)
    by_product = store.read("shop_order_items_by_product")
    back = by_product.join(products, "prod_id", "left").select("order_item_id", "order_id", F.col("prod_name").alias("product_name"), "qty", "created_at")
    assert rows(back) == rows(read_table(spark, small, "shop_order_items"))


def test_names_are_replaced_whether_busy_or_not(spark):
    names = ["busy"] * 50 + ["b ", "B", "b", None, None]
    df = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "i int, name string")
    dictionary = spark.createDataFrame([("busy", 1, 50), ("b ", 2, 1), ("B", 3, 1), ("b", 4, 1)], "word string, id int, n int")
    assert rows(replace_by_key(df, "name", dictionary, "word", "id", "n")) == rows(spark.createDataFrame([(i, {"busy": 1, "b ": 2, "B": 3, "b": 4}.get(n)) for i, n in enumerate(names)], "i int, id int"))


def test_replica_does_not_depend_on_order_batches_or_restarts(spark, scratch):
    rng = random.Random(4)
    start = dt.datetime(2025, 1, 1)
    log = []
    for i in range(400):
        key, kind = rng.randint(1, 30), rng.choice(["INSERT", "UPDATE", "DELETE", "OTHER"])
        old, new = (None if kind == "INSERT" else key), (None if kind == "DELETE" else key)
        log.append((i, kind, old, new, None, None if new is None else rng.choice([None, "A ", "b"]), None, None if new is None else rng.choice([None, 1]), start + dt.timedelta(seconds=rng.randint(0, 60)), "u"))
    last: dict[int, tuple] = {}
    for r in sorted(log, key=lambda r: (r[8], r[0])):
        if r[1] != "OTHER":
            last[r[3] if r[1] == "INSERT" else r[2]] = r
    expected = sorted(((k, r[5], r[7], r[8]) for k, r in last.items() if r[1] != "DELETE"), key=str)

    for files in (1, 5):
        rng.shuffle(log)
        source, run = scratch / f"in{files}", str(scratch / f"run{files}")
        source.mkdir()
        store = TableStore(spark, f"{run}/tables")
        for n in range(files):
            part = spark.createDataFrame(log[n::files], read_schema())
            part.coalesce(1).write.parquet(str(scratch / f"part{files}-{n}"))
            next((scratch / f"part{files}-{n}").glob("*.parquet")).rename(source / f"student_log_{n}.parquet")
            if n % 2 == 0:  # a new start of the stream for every second file
                run_to_end(students.start_student_replica(spark, str(source), store, f"{run}/checkpoint", max_files_per_trigger=1))
        assert rows(students.read_replica(spark, store)) == expected
        # A batch that is run again changes nothing.
        students.merge_into_replica(spark.createDataFrame(log[:50], read_schema()), store)
        assert rows(students.read_replica(spark, store)) == expected


def read_schema():
    from tabwright.sources.schemas import STUDENT_LOG

    return STUDENT_LOG


def test_replica_of_an_empty_log(spark, scratch):
    assert students.read_replica(spark, TableStore(spark, str(scratch / "none"))).count() == 0


def test_merged_groups_leave_unique_names_and_all_students(spark, sf001, scratch):
    store = TableStore(spark, str(scratch / "store"))
    before = read_table(spark, sf001, "students")
    removed = school.merge_duplicate_groups(spark, sf001, store=store)
    moved = sum(r.students for r in removed.collect())
    after, groups = read_current(spark, sf001, "students", store), read_current(spark, sf001, "study_groups", store)
    assert removed.count() > 0 and after.count() == before.count()
    assert groups.where("name is not null").groupBy("name").count().where("count > 1").count() == 0
    assert after.join(removed.select(F.col("id").alias("group_id")), "group_id", "left_semi").count() == 0
    log = read_current(spark, sf001, "student_log", store)
    assert log.where(F.col("user_name") == school.DEFAULT_USER).count() == moved
    assert rows(school.students_at(after, log, JUST_BEFORE, inclusive=False)) == rows(before.select("id", "name", "group_id"))
    assert school.merge_duplicate_groups(spark, sf001, store=store).count() == 0


def test_undoing_a_user_can_be_undone_itself(spark, small, scratch):
    store = TableStore(spark, str(scratch / "store"))
    before = read_table(spark, small, "students")
    outcome = school.undo_user_changes(spark, small, store=store)
    after, log = read_current(spark, small, "students", store), read_current(spark, small, "student_log", store)
    untouched = lambda df: rows(df.select("id", "name", "group_id").join(outcome.where("outcome != 'CONFLICT'"), "id", "left_anti"))
    assert untouched(after) == untouched(before)
    listed = {r.id: (r.name, r.group_id) for r in outcome.where("outcome = 'RESTORED'").collect()}
    assert {r.id: (r.name, r.group_id) for r in after.join(outcome.where("outcome != 'CONFLICT'").select("id"), "id", "left_semi").collect()} == listed
    assert rows(school.students_at(after, log, JUST_BEFORE, inclusive=False)) == rows(before.select("id", "name", "group_id"))
