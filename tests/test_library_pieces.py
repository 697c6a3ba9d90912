"""Row generation, INSERT rendering, key lookup, payload encoding and JSON select requests."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from tabwright.operators.relational import lookup_by_key, select_request
from tabwright.plans.shop_tables import SHOP_TABLES, decoded_entries, encode_image
from tabwright.sources.export import insert_statements
from tabwright.sources.generate import generate_rows
from tabwright.sources.tables import read_table


def test_generate_rows_is_deterministic_and_bounded(spark):
    a = generate_rows(spark, 10_000, 1, 1_000_000, seed=42)
    b = generate_rows(spark, 10_000, 1, 1_000_000, seed=42).repartition(7)
    assert a.count() == 10_000 and sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    lo, hi, n = a.agg(F.min("val"), F.max("val"), F.count_distinct("id")).first()
    assert lo >= 1 and hi <= 1_000_000 and n == 10_000
    fractions = generate_rows(spark, 100, 1, 10, seed=1, integers=False)
    assert fractions.where((F.col("val") < 1) | (F.col("val") > 10)).count() == 0


def test_insert_statements_render_every_type(spark):
    # Values made up for the test.
    df = spark.createDataFrame(
        [(1, "it's", Decimal("1.50"), dt.datetime(2025, 1, 2, 3, 4, 5), dt.date(2025, 1, 2), True), (2, None, None, None, None, None)],
        "id bigint, name string, amount decimal(18,2), at timestamp_ntz, day date, ok boolean",
    )
    got = sorted(r.statement for r in insert_statements(df, "t").collect())
    assert got == [
        "INSERT INTO t (id, name, amount, at, day, ok) VALUES (1, 'it''s', 1.50, TIMESTAMP '2025-01-02 03:04:05', DATE '2025-01-02', TRUE);",
        "INSERT INTO t (id, name, amount, at, day, ok) VALUES (2, NULL, NULL, NULL, NULL, NULL);",
    ]


def test_lookup_by_key_flags_missing_and_repeated_keys(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "k bigint, v string")
    keys = spark.createDataFrame([(1,), (3,), (None,)], "k bigint")
    got = sorted(map(tuple, lookup_by_key(df, keys, "k").collect()), key=str)
    assert got == [(1, 2, "a"), (1, 2, "b"), (3, 0, None)]


def test_encoding_decoded_entries_gives_their_payload_back(spark, sf001):
    log = read_table(spark, sf001, "audit_log")
    for table in SHOP_TABLES.values():
        decoded = decoded_entries(log, table)
        again = encode_image(decoded, table, "again").join(log.select("audit_id", "changed_data").distinct(), "audit_id")
        assert again.where(F.col("again") != F.col("changed_data")).count() == 0


def test_select_request_from_json(spark):
    # Rows made up for the test.
    e = spark.createDataFrame([(21, Decimal("2600"), 70), (22, Decimal("1900"), 80), (23, Decimal("1450"), 70), (24, Decimal("700"), 80), (25, Decimal("1700"), 90)], "emp_id bigint, salary decimal(18,2), dept_id bigint")
    d = spark.createDataFrame([(70, "Foundry"), (80, "Archive")], "dept_id bigint, dept_name string")
    request = json.dumps(
        {
            "tables": ["e", "d"],
            "select_columns": ["e.emp_id", "d.dept_name"],
            "join_conditions": ["e.dept_id = d.dept_id"],
            "where_conditions": ["e.salary > 1500", ""],
            "subquery_conditions": [{"column": "e.emp_id", "table": "e", "value": "emp_id", "where": "salary < 2000"}],
        }
    )
    assert sorted(map(tuple, select_request({"e": e, "d": d}, request).collect())) == [(22, "Archive")]


def test_not_in_subquery_follows_sql_null_rule(spark):
    from tabwright.operators.relational import InSubquery, select_query

    e = spark.createDataFrame([(1,), (2,), (None,)], "emp_id bigint")
    sub = spark.createDataFrame([(2,)], "emp_id bigint")
    with_null = spark.createDataFrame([(2,), (None,)], "emp_id bigint")
    got = select_query({"e": e}, ["e.emp_id"], subquery_conditions=[InSubquery("e.emp_id", sub, "emp_id", negate=True)])
    assert [r.emp_id for r in got.collect()] == [1]
    none = select_query({"e": e}, ["e.emp_id"], subquery_conditions=[InSubquery("e.emp_id", with_null, "emp_id", negate=True)])
    assert none.count() == 0


def test_json_fields(spark):
    from tabwright.functions.json import json_field, json_fields

    # Requests made up for the test.
    df = spark.createDataFrame([('{"query_type": "select", "table": "employees"}',), ('{"table": 5}',), (None,)], "request string")
    got = json_fields(df, "request", ["query_type", "table"]).select("query_type", "table").collect()
    assert [tuple(r) for r in got] == [("select", "employees"), (None, "5"), (None, None)]
    assert df.select(json_field(F.col("request"), "table")).first()[0] == "employees"


def test_table_store_switches_versions_together(spark, scratch):
    from tabwright.sources.tables import TableStore

    store = TableStore(spark, str(scratch / "store"))
    assert store.read("a") is None
    first = spark.createDataFrame([(1,)], "x bigint")
    store.replace(first, "a")
    pending_a = store.write_version(spark.createDataFrame([(2,)], "x bigint"), "a")
    pending_b = store.write_version(spark.createDataFrame([(3,)], "x bigint"), "b")
    # Written but not committed: readers still see the old version and no table b.
    assert [r.x for r in store.read("a").collect()] == [1] and store.read("b") is None
    store.commit({"a": pending_a, "b": pending_b}, {"rows_affected": 2})
    assert [r.x for r in store.read("a").collect()] == [2] and [r.x for r in store.read("b").collect()] == [3]
    assert store.last_note("b") == {"rows_affected": 2}
