"""Personal data against plain patterns run one by one; all addresses and numbers are made up for the tests."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from tabwright.llm.private_data import KINDS, find_private, totals_before

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def counts(kind: str, value: str) -> bool:
    digits = [int(c) for c in value if c.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def expected(text: str) -> list[tuple]:
    return [(k, m.start(), m.end()) for k in KINDS for m in re.finditer(PLAIN[k], text) if counts(k, m.group())]


def test_certain_finds_equal_plain_patterns(spark):
    rng = random.Random(11)
    pieces = ["a", "b.c", "@", "x@y.z", ".", "-", " ", "+", "(", ")", "1", "23", "4.5.6.7", "256", "0", "4111111111111111", "4111 1111-1111 1111", "+44 20 7946 0958", "ü", "😀", "_", "%"]
    texts = [None, "", "x@y.z " * 700] + ["".join(rng.choice(pieces) for _ in range(rng.randint(1, 30))) for _ in range(3000)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, certain string")
    found = {r.doc_id: [tuple(s) for s in r.certain] for r in find_private(docs).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        assert found[i] == expected(text or ""), text


def test_trees_add_what_looks_like_certain_finds(spark):
    rows = [(i, f"Write down +1 ({200 + i % 700}) 555-{1000 + i} or {['mail', 'ask', 'try'][i % 3]} p{i}@site{i % 9}.example.com by 2024-05-{10 + i % 18}.") for i in range(400)]
    rows += [(1000, "Ask at (212) 555-0188 soon"), (1001, "or p7 (at) site3.example.com today"), (1002, "on 2024-05-11 at 10.30"), (1002, "none")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = [(r.doc_id, [(s.kind, r.text[s.start : s.end]) for s in r.spans]) for r in find_private(docs).join(docs, "doc_id").where("doc_id between 1000 and 1001").collect()]
    assert sorted(got) == [(1000, [("phone", "(212) 555-0188")]), (1001, [("email", "p7 (at) site3.example.com")])]
    assert all(len(r.spans) == 0 for r in find_private(docs).where("doc_id = 1002").collect())
    assert all(len(r.spans) == 2 for r in find_private(docs).where("doc_id < 1000").collect())


def test_empty_table_and_texts_without_finds(spark):
    docs = spark.createDataFrame([(None, "none"), (1, None), (1, None)], "doc_id bigint, text string")
    assert [r.spans for r in find_private(docs).collect()] == [[], [], []]
    assert find_private(docs.limit(0)).count() == 0


def test_totals_over_several_blocks(spark):
    lengths = spark.range(1).select(F.transform(F.sequence(F.lit(1), F.lit(1000)), lambda i: i % 7).alias("n"))
    (totals,), (values,) = lengths.select(totals_before(F.col("n"))).first(), lengths.first()
    assert totals == [sum(values[:i]) for i in range(1000)]
