"""Cases where a plausible implementation gives a wrong answer; all rows are made up."""

from __future__ import annotations

import shutil

import pytest

from tabwright.functions.parsing import strict_bigint
from tabwright.operators.mutations import insert_rows, update_by_key
from tabwright.operators.relational import InSubquery, select_query
from tabwright.plans.events import typed_props
from tabwright.plans.staff import DdlRequest, insert_with_auto_key, run_ddl
from tabwright.plans.students import student_cascade_delete
from tabwright.sources.tables import TableStore
from tabwright.streaming import audit_ingest, change_report, students, windowed_counts

STREAMS = [
    (students.stream_group_counts, "student_log"),
    (students.stream_student_audit_log, "student_log"),
    (audit_ingest.stream_audit_ingest, "audit_log"),
    (change_report.stream_change_report, "audit_log"),
    (windowed_counts.stream_windowed_change_counts, "audit_log"),
]


@pytest.mark.parametrize("job,table", STREAMS, ids=[j.__name__ for j, _ in STREAMS])
def test_streams_read_tables_stored_as_folders(spark, data_root, scratch, job, table):
    base = data_root / "sf0.001"
    for source in base.glob("*.parquet"):
        if source.stem != table:
            shutil.copy(source, scratch / source.name)
    spark.read.parquet(str(base / f"{table}.parquet")).repartition(3).write.parquet(str(scratch / f"{table}.parquet"))
    from_file, from_folder = job(spark, str(base)), job(spark, str(scratch))
    assert from_file.count() > 0
    assert sorted(map(str, from_folder.collect())) == sorted(map(str, from_file.collect()))


def test_a_stream_without_its_table_fails(spark, scratch):
    with pytest.raises(FileNotFoundError):
        students.stream_group_counts(spark, str(scratch))


def test_number_text_with_a_line_break_is_no_number(spark):
    df = spark.createDataFrame([("12\n",), ("12",)], "t string")
    assert [r[0] for r in df.select(strict_bigint("t")).collect()] == [None, 12]


def test_new_keys_avoid_explicit_keys_of_the_same_request(spark):
    target = spark.createDataFrame([(1, "a")], "k bigint, v string")
    rows = spark.createDataFrame([(1, 2, "b"), (2, None, "c")], "_position int, k bigint, v string")
    assert sorted(r.k for r in insert_rows(target, rows, "k", "_position", {}).collect()) == [2, 3]


def test_updates_given_twice_change_a_row_once_and_conflicts_fail(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, v string")
    twice = spark.createDataFrame([(1, "x"), (1, "x")], "k bigint, v string")
    assert sorted(map(tuple, update_by_key(df, twice, "k", ["v"])[0].collect())) == [(1, "x"), (2, "b")]
    with pytest.raises(Exception, match="several updates for key 1"):
        update_by_key(df, spark.createDataFrame([(1, "x"), (1, "y")], "k bigint, v string"), "k", ["v"])[0].collect()


def test_not_in_an_empty_subquery_keeps_null_rows(spark):
    e = spark.createDataFrame([(1,), (None,)], "k bigint")
    out = select_query({"e": e}, ["e.k"], subquery_conditions=[InSubquery("e.k", e.limit(0), "k", negate=True)])
    assert out.count() == 2


def test_grouped_requests_take_any_aggregate(spark):
    e = spark.createDataFrame([(1, 2.0), (1, 3.0)], "k bigint, x double")
    assert [tuple(r) for r in select_query({"e": e}, ["e.k", "round(avg(e.x), 1) as m"], group_by=["e.k"]).collect()] == [(1, 2.5)]


def test_cascading_deletes_add_to_the_delete_log(spark, data_root, scratch):
    store = TableStore(spark, str(scratch / "school"))
    removed = [student_cascade_delete(spark, str(data_root / "sf0.001"), store=store).count() for _ in range(2)]
    assert removed[0] > 0
    assert store.read("student_delete_log").count() == sum(removed)


def test_auto_key_column_is_remembered_by_the_table(spark):
    run_ddl(spark, "default", DdlRequest("CREATE", "auto_keys", (("id", "bigint"), ("name", "string")), auto_key="id"))
    out = insert_with_auto_key(spark, "default", "auto_keys", spark.createDataFrame([("b",), ("a",)], "name string"), ["name"])
    rows = sorted(map(tuple, out.collect()))
    run_ddl(spark, "default", DdlRequest("DROP", "auto_keys"))
    assert rows == [(1, "a"), (2, "b")]
    with pytest.raises(ValueError):
        run_ddl(spark, "default", DdlRequest("CREATE", "auto_keys", (("id", "bigint"),), auto_key="other"))


def test_event_properties_by_status(spark):
    cases = {
        None: ("MISSING", None), " \n": ("MISSING", None), '{"k": 7}': ("OK", 7), ' { "z": [1], "k" : -3 } ': ("OK", -3), '{"k": 7.0}': ("OK", None), '{"k": "7"}': ("OK", None),
        '{"K": 7}': ("OK", None), '{"a": {"k": 7}}': ("OK", None), "{}": ("OK", None), '{"k": 9223372036854775808}': ("OK", None), '{"k": 1, "k": 1}': ("OK", 1),
        '{"a": {"x": 1, "x": 2}, "k": 5}': ("OK", 5), '{"k": "7", "k": "7"}': ("OK", None), '{"k": 1, "a": "it\'s \\" } x"}': ("OK", 1),
        '{"k": 1, "k": 1} x': ("BAD", None), "{'k': 7}": ("BAD", None), '{"k": 7}} {': ("BAD", None), '{"k": 7}] [': ("BAD", None), '{"k": 7}, "b": 1': ("BAD", None), '{"k": 7, "a": "\n"}': ("BAD", None), '{"k": 07}': ("BAD", None),
        "[7]": ("BAD", None), "7": ("BAD", None), '{"k": 7': ("BAD", None), '{"k": 7} x': ("BAD", None), '{"k": 7}, {"k": 8}': ("BAD", None), "{k: 7}": ("BAD", None),
    }
    out = typed_props(spark.createDataFrame(list(enumerate(cases)), "event_id bigint, props string")).orderBy("event_id")
    assert {p: (r.status, r.k) for p, r in zip(cases, out.collect())} == cases
