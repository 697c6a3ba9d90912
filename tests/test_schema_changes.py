"""Changed procedures and columns, on small catalogs."""

from __future__ import annotations

import random

from tabwright.plans.schema_diff import SchemaDiff, changed_procedures, common_lines
from tabwright.sources.schemas import SCHEMAS


def brute_common_lines(a: list[str], b: list[str]) -> int:
    best = [0] * (len(b) + 1)
    for x in a:
        above = best[:]
        for j, y in enumerate(b, 1):
            best[j] = above[j - 1] + 1 if x == y else max(above[j], best[j - 1])
    return best[-1]


def test_common_lines_equal_brute_force():
    rng = random.Random(5)
    for _ in range(300):
        a, b = (rng.choices("abcd", k=rng.randint(0, 90)) for _ in range(2))
        assert common_lines(a, b) == brute_common_lines(a, b)


def catalog(spark, objects=(), columns=()) -> SchemaDiff:
    tables = [spark.createDataFrame(list(rows), SCHEMAS[name]) for name, rows in (("catalog_objects", objects), ("catalog_columns", columns), ("catalog_constraints", []))]
    return SchemaDiff(*tables, "dev", "prod")


def test_changed_procedures(spark):
    sources = {"SAME": (["a\n"], ["a\n"]), "SPLIT": (["a", "b"], ["ab", None]), "EDIT": (["a\n", None, "x\n", "c \n"], ["a\n", "b\n", "b\n", "c \n"]), "GONE": (None, ["a;"])}
    objects = [(owner, "PROCEDURE", name, lines) for name, both in sources.items() for owner, lines in zip(("DEV", "PROD"), both)]
    found = {r.object_name: tuple(r)[1:] for r in catalog(spark, objects).procedure_changes().collect()}
    assert found == {"EDIT": (1, 2, "CREATE OR REPLACE a\nx\nc;"), "GONE": (0, 1, "CREATE OR REPLACE ;")}


def test_swapped_schemas_swap_the_line_counts(spark, sf001):
    diff = SchemaDiff.load(spark, sf001)
    forth = {(r.object_name, r.lines_added, r.lines_removed) for r in changed_procedures(spark, sf001).collect()}
    back = SchemaDiff(diff.objects, diff.columns, diff.constraints, diff.prod, diff.dev).procedure_changes().collect()
    assert forth and forth == {(r.object_name, r.lines_removed, r.lines_added) for r in back}
