"""Logs stored by day and comparison of stored snapshots."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tabwright.operators.history import capture_changes, capture_stored_changes
from tabwright.plans import shop
from tabwright.sources.day_log import DayLog
from tabwright.sources.schemas import SCHEMAS
from tabwright.sources.tables import CommitConflict, TableStore


def test_purge_writes_only_the_day_of_its_target(spark, scratch, monkeypatch):
    noon = dt.datetime(2025, 3, 1, 12)
    times = [noon + dt.timedelta(hours=6 * i) for i in range(12)] + [None, noon]
    log = spark.createDataFrame([(i, "ORDERS", "1", "x", "U", t) for i, t in enumerate(times)], SCHEMAS["audit_log"])
    store = TableStore(spark, str(scratch / "log"))
    days = DayLog(store, "log", SCHEMAS["audit_log"])
    assert days.read().isEmpty()
    days.load(log)
    before = days.folders()
    assert sorted(map(tuple, days.read().collect())) == sorted(map(tuple, log.collect()))

    def fail(*args, **kwargs):
        raise CommitConflict("made up for the test")

    with monkeypatch.context() as patch:
        patch.setattr(store, "commit", fail)
        with pytest.raises(CommitConflict):
            days.purge_after("2025-03-02 12:00:00")
    assert days.folders() == before and days.read().count() == 14

    days.purge_after("2025-03-02 12:00:00")
    after = days.folders()
    assert {d for d in after if after[d] != before.get(d)} == {"2025-03-02"} and set(after) == {"none", "2025-03-01", "2025-03-02"}
    assert sorted(r.audit_id for r in days.read().collect()) == [0, 1, 2, 3, 4, 12, 13]
    days.purge_after("2024-01-01 00:00:00")
    assert [r.audit_id for r in days.read().collect()] == [12]


def test_stored_snapshots_compare_like_whole_ones(spark, scratch):
    before = spark.range(-500, 5000).select("id", F.when(F.col("id") % 7 != 0, F.col("id").cast("string")).alias("a"), F.lit(None).cast("string").alias("b"))
    swapped = F.col("id").between(1200, 1210)
    after = before.where("id not in (1300, -3)").select("id", F.when(swapped, F.col("b")).otherwise(F.col("a")).alias("a"), F.when(swapped, F.col("a")).alias("b"))
    after = after.union(spark.createDataFrame([(9000, "new", None), (None, "no key", None)], "id bigint, a string, b string"))
    before.write.parquet(str(scratch / "before"))
    after.write.parquet(str(scratch / "after"))
    before, after = (spark.read.parquet(str(scratch / name)) for name in ("before", "after"))
    found = capture_stored_changes(before, after, "id", ["a", "b"], width=100)
    assert sorted(map(str, found.collect())) == sorted(map(str, capture_changes(before, after, "id", ["a", "b"]).collect()))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("LeftSemi") == 2 and plan.count("strategy=broadcast") == 2


def test_rollback_preview_equals_the_full_comparison(spark, sf001):
    found = {tuple(r) for r in shop.rollback_changes(spark, sf001).collect()}
    for name, restored in shop.restore_shop(spark, sf001, shop.DEFAULT_AS_OF).items():
        table = shop.SHOP_TABLES[name]
        current = spark.read.parquet(f"{sf001}/{table.source}.parquet")
        changes = capture_changes(current, restored, table.key, [c for c in restored.columns if c != table.key])
        assert {(name, r[0], r.op) for r in changes.collect()} == {r for r in found if r[0] == name}
