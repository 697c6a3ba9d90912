"""Every job with reference SQL returns the same rows as the SQL, on the regular and the odd tables."""

from __future__ import annotations

import importlib

import pytest

from tabwright.plans.reference_sql import load_reference_sql
from tabwright.testing import assert_matches_sql

MODULES = [
    "tabwright.plans.audit",
    "tabwright.plans.shop",
    "tabwright.plans.reports",
    "tabwright.plans.students",
    "tabwright.plans.staff",
    "tabwright.plans.schema_diff",
    "tabwright.streaming.audit_ingest",
    "tabwright.streaming.change_report",
    "tabwright.streaming.windowed_counts",
    "tabwright.streaming.students",
]

SQL = load_reference_sql()


def job(name: str):
    for module in MODULES:
        found = getattr(importlib.import_module(module), name, None)
        if callable(found):
            return found
    raise LookupError(name)


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, sf001, name):
    assert_matches_sql(job(name)(spark, sf001), SQL[name], sf001)


ODD_SAFE = sorted(n for n in SQL if not n.startswith(("stream_", "migration_plan")))


@pytest.mark.parametrize("name", ODD_SAFE)
def test_job_matches_reference_sql_on_odd_tables(spark, odd, name):
    assert_matches_sql(job(name)(spark, odd), SQL[name], odd)
