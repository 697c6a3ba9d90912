"""Periodic runs against a search of all periods, on words made up for the tests."""

from __future__ import annotations

import random

import numpy as np

from tabwright.llm.periodic_runs import PRIME, collapse_runs, find_runs, occurrences, run_digests, transform, word_codes


def all_runs(words: list) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end - start >= period and end - start + period >= 12:
                found.setdefault((start, end - start + period), period)
            start = end + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def test_transform_inverts_and_finds_blocks():
    rng = np.random.default_rng(3)
    values = rng.integers(0, PRIME, (5, 64)).astype(np.uint64)
    assert (transform(transform(values), inverse=True) == values).all()
    window = rng.integers(1, 3, (200, 40)).astype(np.uint64)
    block = window[:, 7:12]
    expected = (np.lib.stride_tricks.sliding_window_view(window, 5, axis=1) == block[:, None, :]).all(2)
    assert (occurrences(block, window) == expected).all()


def test_runs_equal_a_search_of_all_periods():
    rng = random.Random(5)
    for _ in range(1500):
        texts = []
        for _ in range(rng.randint(1, 5)):
            words = [rng.randrange(rng.choice([1, 2, 3, 50])) for _ in range(rng.choice([0, 5, 12, 13, 40, 200]))]
            if rng.random() < 0.6 and words:
                a = rng.randrange(len(words))
                p = 1 + rng.randrange(max(1, (len(words) - a) // 2))
                words = [w if i < a else words[a + (i - a) % p] for i, w in enumerate(words)]
            if rng.random() < 0.3 and words:
                words[rng.randrange(len(words))] = 99
            texts.append(words)
        _, codes, starts = word_codes([" ".join(map(str, t)).encode() for t in texts])
        expected = [(s + int(starts[i]), n, p) for i, t in enumerate(texts) for s, n, p in all_runs(t)]
        assert find_runs(codes, int(np.diff(starts).max(initial=0))) == sorted(expected)


def test_long_loop_in_a_long_text():
    words = [*range(20_000), *[20_000 + i % 9001 for i in range(40_000)]]
    codes = np.array(words, np.uint64) + np.uint64(1)
    assert find_runs(codes, len(codes)) == [(20_000, 40_000, 9001)]
    assert find_runs(np.ones(100_000, np.uint64), 100_000) == [(0, 100_000, 1)]


def test_collapsed_texts(spark, odd_docs):
    # A no-break space does not separate words.
    loop = "a b c " * 5 + "a\u00a0b end"
    docs = spark.createDataFrame([(1, loop, 0), (2, "x " * 11, 0), (2, "x\t" * 12, 0), (3, None, 0)], "doc_id bigint, text string, runs int")
    got = sorted(((r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in collapse_runs(docs).collect()), key=str)
    assert got == [
        (1, 17, [(0, 15, 3)], "a b c a\u00a0b end"),
        (2, 11, [], " ".join("x" * 11)),
        (2, 12, [(0, 12, 1)], "x"),
        (3, 0, [], ""),
    ]
    assert collapse_runs(odd_docs).count() == odd_docs.count()
    top = {r.doc_id: (r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in run_digests(docs.where("doc_id != 2")).collect()}
    assert top == {1: (1, 0, 15, 3, 5000), 3: (0, None, None, None, None)}
    assert run_digests(docs.limit(0)).count() == 0
