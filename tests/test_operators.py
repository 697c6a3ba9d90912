"""Operators against brute-force versions on small rows built here (odd rows included)."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tabwright.operators.graph import ancestors, cycle_groups, edge_table, peel, transitive_closure
from tabwright.operators.history import capture_changes, restore_as_of
from tabwright.operators.integrity import ColumnRule, column_violations, foreign_key_violations, key_violations, unique_violations
from tabwright.operators.keys import assign_missing_keys, assign_sequence
from tabwright.operators.mutations import delete_by_key, update_by_key
from tabwright.operators.running import with_prior_max
from tabwright.operators.sequence import time_bucket, with_neighbors, with_ordinal

BASE = dt.datetime(2025, 1, 1)


def test_assign_sequence_is_dense_and_ordered(spark):
    rng = random.Random(7)
    rows = [(rng.choice([None, 1, 2, 3]), rng.choice(["a", "b", None])) for _ in range(200)]
    df = spark.createDataFrame(rows, "x int, y string")
    out = assign_sequence(df, ["x", "y"], 100, "seq", partitions=5).collect()
    assert sorted(r.seq for r in out) == list(range(101, 301))
    ordered = sorted(out, key=lambda r: r.seq)
    keys = [((r.x is not None, r.x or 0), (r.y is not None, r.y or "")) for r in ordered]
    assert keys == sorted(keys)


def test_assign_missing_keys_keeps_explicit_keys(spark):
    df = spark.createDataFrame([(5, "a"), (None, "c"), (2, "b"), (None, "a"), (None, "a")], "k bigint, name string")
    out = assign_missing_keys(df, "k", ["name"], partitions=3).collect()
    assert sorted(r.k for r in out) == [2, 5, 6, 7, 8]
    assert sorted(r.k for r in out if r.name == "a" and r.k > 5) == [6, 7]


def _events(spark):
    rng = random.Random(3)
    rows = []
    for i in range(300):
        key = 1 if i % 3 else rng.randint(2, 6)  # key 1 is hot
        t = None if i % 97 == 0 else BASE + dt.timedelta(minutes=rng.randint(0, 600))
        rows.append((key, t, i, rng.choice(["I", "U", "D"])))
    return spark.createDataFrame(rows, "k bigint, t timestamp_ntz, id bigint, op string")


def test_with_neighbors_matches_one_window(spark):
    df = _events(spark)
    got = with_neighbors(df, ["k"], ["t", "id"], time_bucket("t"), ["op"]).select("id", "prev.id", "next.id")
    w = Window.partitionBy("k").orderBy(F.col("t").asc_nulls_last(), "id")
    want = df.select("id", F.lag("id").over(w).alias("p"), F.lead("id").over(w).alias("n"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_with_ordinal_matches_row_number(spark):
    df = _events(spark)
    got = with_ordinal(df, ["k"], ["t", "id"], time_bucket("t"), "n").select("id", "n")
    w = Window.partitionBy("k").orderBy(F.col("t").asc_nulls_last(), "id")
    want = df.select("id", F.row_number().over(w).alias("n"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_prior_max_over_several_ranges(spark):
    rng = random.Random(11)
    ids = rng.sample(range(1, 10_000_000), 500)
    rows = [(i, BASE + dt.timedelta(seconds=rng.randint(0, 10_000))) for i in ids]
    df = spark.createDataFrame(rows, "id bigint, t timestamp_ntz")
    got = {r.id: r.prior_max for r in with_prior_max(df, "id", "t", rows_per_range=40).collect()}
    best = None
    for i, t in sorted(rows):
        assert got[i] == best
        best = t if best is None else max(best, t)


def test_graph_closure_cycles_and_levels(spark):
    # A diamond, a self-reference, a two-table cycle and a table behind the cycle.
    edges = [("B", "A"), ("C", "A"), ("D", "B"), ("D", "C"), ("E", "D"), ("E", "A"), ("S", "S"), ("X", "Y"), ("Y", "X"), ("Z", "X")]
    e = spark.createDataFrame(edges, "table_name string, depends_on string")
    closure = {(r.table_name, r.ancestor): r.distance for r in transitive_closure(e).collect()}
    assert closure[("E", "A")] == 1 and closure[("E", "B")] == 2 and closure[("D", "A")] == 2
    assert closure[("S", "S")] == 1 and closure[("X", "X")] == 2 and closure[("Z", "Y")] == 2
    assert ("A", "B") not in closure
    cycles = {r.table_name: (r.cycle_group, r.members) for r in cycle_groups(e).collect()}
    assert cycles == {"S": ("S", 1), "X": ("X", 2), "Y": ("X", 2)}
    levels, blocked = peel(e)
    assert {r.table_name: r.level for r in levels.collect()} == {"B": 1, "C": 1, "D": 2, "E": 3}
    assert {r.table_name for r in blocked.collect()} == {"S", "X", "Y", "Z"}
    assert sorted(r.table_name for r in ancestors(spark.createDataFrame([("D",), ("Z",)], "table_name string"), e).collect()) == ["A", "B", "C", "X", "Y"]


def test_cycles_that_lead_to_each_other_stay_apart(spark):
    """Three cycles in a row, joined by a table that lies on none, with repeated and null edges."""
    edges = [("C", "D"), ("D", "C"), ("D", "M"), ("M", "A"), ("A", "B"), ("B", "F"), ("F", "A"), ("F", "P"), ("P", "Q"), ("Q", "P"), ("Q", "Q"), ("C", "D"), ("A", None), (None, "A"), ("K", "C")]
    e = edge_table(spark.createDataFrame(edges, "table_name string, depends_on string"))
    cycles = {r.table_name: (r.cycle_group, r.members) for r in cycle_groups(e).collect()}
    assert cycles == {"C": ("C", 2), "D": ("C", 2), "A": ("A", 3), "B": ("A", 3), "F": ("A", 3), "P": ("P", 2), "Q": ("P", 2)}
    assert cycle_groups(e.limit(0)).isEmpty() and peel(e.limit(0))[0].isEmpty()


def test_integrity_checks(spark):
    df = spark.createDataFrame([(1, "a" * 101, None), (2, None, 5), (2, "ok", 9), (None, "x", 1)], "id bigint, name string, ref bigint")
    rules = [ColumnRule("name", "not_null"), ColumnRule("name", "max_length", 100)]
    assert sorted(map(tuple, column_violations(df, "t", "id", rules).collect()), key=str) == sorted([("t", 1, "name", "max_length"), ("t", 2, "name", "not_null")], key=str)
    keys = {r.id: r.copies for r in key_violations(df, "id").collect()}
    assert keys == {2: 2, None: 1}
    parents = spark.createDataFrame([(5,)], "id bigint")
    assert sorted(r.ref for r in foreign_key_violations(df, parents, "ref", "id").collect()) == [1, 9]
    names = spark.createDataFrame([(1, "A"), (2, "A"), (3, "a"), (4, None), (5, None), (6, "A ")], "id bigint, name string")
    assert [(r.name, r.copies, r.ids) for r in unique_violations(names, ["name"], "id").collect()] == [("A", 2, [1, 2])]


def test_update_and_delete_by_key(spark):
    df = spark.createDataFrame([(1, 10), (1, None), (2, 20), (3, 30)], "id bigint, v bigint")
    updates = spark.createDataFrame([(1, None), (7, 5)], "id bigint, v bigint")
    new, affected, updated = update_by_key(df, updates, "id", ["v"])
    assert sorted(map(tuple, new.collect()), key=str) == sorted([(1, None), (1, None), (2, 20), (3, 30)], key=str)
    assert sorted(map(tuple, affected.collect())) == [(1, 2), (7, 0)]
    assert updated.count() == 2
    remaining, affected, deleted = delete_by_key(df, spark.createDataFrame([(1,), (9,)], "id bigint"), "id")
    assert sorted(r.id for r in remaining.collect()) == [2, 3]
    assert sorted(map(tuple, affected.collect())) == [(1, 2), (9, 0)]
    assert deleted.count() == 2


def test_restore_as_of_equals_simulated_history(spark):
    rng = random.Random(5)
    cuts = [BASE + dt.timedelta(minutes=40), BASE + dt.timedelta(minutes=41, seconds=1)]
    log, state, snapshots = [], {}, {}
    for i in range(400):
        t = BASE + dt.timedelta(minutes=i // 3)  # ties on time
        for cut in cuts:
            if t > cut and cut not in snapshots:
                snapshots[cut] = dict(state)
        key = rng.randint(1, 15)
        if key in state and rng.random() < 0.2:
            log.append((key, t, i, "D", state.pop(key)))
        elif key in state:
            log.append((key, t, i, "U", state[key]))  # the row before the update
            state[key] = rng.choice(["x", "y", None])
        else:
            state[key] = rng.choice(["p", "q"])
            log.append((key, t, i, "I", state[key]))
    entries = spark.createDataFrame(log, "k bigint, t timestamp_ntz, id bigint, op string, v string")
    current = spark.createDataFrame(list(state.items()), "k bigint, v string")
    for cut in cuts:
        got = restore_as_of(current, entries, "k", "t", "id", F.lit(cut).cast("timestamp_ntz"), op_col="op")
        assert dict(map(tuple, got.collect())) == snapshots[cut]


def test_capture_changes_applied_to_before_gives_after(spark):
    before = spark.createDataFrame([(1, "a", 1), (2, "b", None), (3, "c", 3)], "id bigint, name string, g bigint")
    after = spark.createDataFrame([(1, "a", 1), (2, "b", 4), (4, "d", None)], "id bigint, name string, g bigint")
    changes = {r.id: r for r in capture_changes(before, after, "id", ["name", "g"]).collect()}
    assert {k: v.op for k, v in changes.items()} == {2: "U", 3: "D", 4: "I"}
    state = {r.id: (r.name, r.g) for r in before.collect()}
    for k, c in changes.items():
        if c.op == "D":
            state.pop(k)
        else:
            state[k] = (c.new_name, c.new_g)
    assert state == {r.id: (r.name, r.g) for r in after.collect()}


def test_latest_per_key_top_n_and_set_operations(spark):
    from tabwright.operators.relational import latest_per_key, set_minus, set_union, top_n_per_group

    df = spark.createDataFrame([(1, 5, "a"), (1, 7, "b"), (2, 3, "c"), (2, 3, "d"), (3, None, "e")], "k bigint, t bigint, v string")
    latest = {r.k: r.v for r in latest_per_key(df, ["k"], [F.col("t").desc_nulls_last(), F.col("v")]).collect()}
    assert latest == {1: "b", 2: "c", 3: "e"}
    top = sorted((r.k, r.rank, r.v) for r in top_n_per_group(df, ["k"], [F.col("t").desc_nulls_last(), F.col("v")], 1).collect())
    assert top == [(1, 1, "b"), (2, 1, "c"), (3, 1, "e")]
    a = spark.createDataFrame([(1,), (1,), (2,), (None,)], "x bigint")
    b = spark.createDataFrame([(2,), (3,)], "x bigint")
    assert sorted(r.x for r in set_minus(a, b).collect() if r.x is not None) == [1] and set_minus(a, b).count() == 2
    assert set_union(a, b).count() == 4
