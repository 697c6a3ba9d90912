"""Column functions: strict parsing, payload text, pay rules, parity."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tabwright.functions.money import annual_reward
from tabwright.functions.parsing import strict_bigint, strict_decimal, strict_timestamp
from tabwright.plans.shop import parity_vote
from tabwright.plans.shop_tables import CUSTOMERS, ORDERS, decoded_entries


def test_strict_parsing_rejects_lenient_casts(spark):
    rows = spark.createDataFrame([("12",), ("-3",), ("1.5",), (" 7",), ("1e3",), ("",), ("n/a",), (None,)], "s string")
    out = rows.select("s", strict_bigint("s").alias("i"), strict_decimal("s").alias("d")).collect()
    got = {r.s: (r.i, r.d) for r in out}
    assert got["12"] == (12, Decimal("12.00"))
    assert got["-3"] == (-3, Decimal("-3.00"))
    assert got["1.5"] == (None, Decimal("1.50"))
    assert got[" 7"] == (None, None)
    assert got["1e3"] == (None, None)
    assert got[""] == (None, None)
    assert got[None] == (None, None)


def test_strict_timestamp_requires_exact_form(spark):
    rows = spark.createDataFrame([("2025-05-03 09:40:00",), ("2025-02-30 10:00:00",), ("2025-5-3 09:40:00",), ("2025-05-03T09:40:00",)], "s string")
    got = [r[0] for r in rows.select(strict_timestamp("s")).collect()]
    assert str(got[0]) == "2025-05-03 09:40:00"
    assert got[1:] == [None, None, None]


def test_annual_reward(spark):
    rows = spark.createDataFrame([(Decimal("50000.00"), 10), (None, 10), (Decimal("-1.00"), 10), (Decimal("100.00"), None), (Decimal("100.00"), -5)], "salary decimal(18,2), pct int")
    got = [r[0] for r in rows.select(annual_reward(F.col("salary"), F.col("pct"))).collect()]
    assert got[0] == Decimal("660000")
    assert got[1:] == [None, None, None, None]


def test_parity_vote_cases(spark):
    cases = {"TRUE": [2, 4, 5], "FALSE": [1, 2.5, 4], "EQUAL": [1, 2, None]}
    for verdict, values in cases.items():
        df = spark.createDataFrame([(None if v is None else Decimal(str(v)),) for v in values], "amount decimal(18,2)")
        assert parity_vote(F.col("amount"), df).first()["verdict"] == verdict
    empty = spark.createDataFrame([], "amount decimal(18,2)")
    assert tuple(parity_vote(F.col("amount"), empty).first()) == (0, 0, "EQUAL")


def _log(spark, rows):
    return spark.createDataFrame(rows, "audit_id bigint, table_name string, pk_value string, changed_data string, operation_type string, change_time timestamp_ntz")


def test_decode_customers_keeps_text_exactly(spark):
    t = dt.datetime(2025, 1, 1)
    # Names made up for the test.
    rows = [(1, "CUSTOMERS", "1", "full_name=  Smith, John , status_code=-1, created_at=2023-01-02 08:00:00", "U", t)]
    r = decoded_entries(_log(spark, rows), CUSTOMERS).first()
    assert r.full_name == "  Smith, John " and r.status_code == -1


def test_random_text_round_trips_through_encode_and_decode(spark):
    import random

    from tabwright.plans.shop_tables import SHOP_TABLES, encode_image

    rng = random.Random(17)
    # Adversarial text made up for the test: separators, labels of later fields, '=' and Unicode.
    pieces = [",", ", ", "=", " ", "amount=", ", amount=", ", qty=", ", created_at=", ", status_code=", "Ёж", "x", "\n", "'", "%"]

    def text():
        return "".join(rng.choice(pieces) for _ in range(rng.randint(1, 8))).strip() or "x"

    t0 = dt.datetime(2025, 1, 1, 12, 30, 45)
    tables = {
        "CUSTOMERS": [(i, text(), rng.choice([None, -1, 0, 4]), rng.choice([None, t0])) for i in range(200)],
        "ORDERS": [(i, rng.choice([None, 7]), rng.choice([None, t0]), rng.choice([None, text()]), rng.choice([None, Decimal("0.50"), Decimal("-3.00"), Decimal("1234.56")])) for i in range(200)],
        "ORDER_ITEMS": [(i, rng.choice([None, 3]), rng.choice([None, text()]), rng.choice([None, 2]), rng.choice([None, t0])) for i in range(200)],
    }
    types = {"text": "string", "int": "bigint", "ts": "timestamp_ntz", "money": "decimal(18,2)"}
    for name, rows in tables.items():
        table = SHOP_TABLES[name]
        schema = ", ".join([f"{table.key} bigint"] + [f"{n} {types[k]}" for n, k in table.fields])
        images = spark.createDataFrame(rows, schema)
        log = encode_image(images, table).select(
            F.col(table.key).alias("audit_id"), F.lit(name).alias("table_name"), F.col(table.key).cast("string").alias("pk_value"), "changed_data", F.lit("U").alias("operation_type"), F.lit(t0).cast("timestamp_ntz").alias("change_time")
        )
        decoded = decoded_entries(log, table).select(table.key, *table.labels)
        assert sorted(map(tuple, decoded.collect()), key=str) == sorted(map(tuple, images.collect()), key=str)
