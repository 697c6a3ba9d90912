from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

import corpus_pipeline
from tabwright.llm import near_duplicates, near_vectors, repeats
from tabwright.llm.components import components


def brute_repeats(docs: list[tuple[int, str]]) -> dict[int, tuple[int, int, bytes]]:
    """Bytes removed, runs and what remains, by looking every string up in all earlier ones."""
    seen, out = set(), {}
    for doc_id, text in sorted(docs):
        data = text.encode()
        gone = np.zeros(len(data) + 1, bool)
        for at in range(len(data) - repeats.LENGTH + 1):
            string = data[at : at + repeats.LENGTH]
            if string in seen:
                gone[at : at + repeats.LENGTH] = True
            seen.add(string)
        gone = gone[:-1]
        out[doc_id] = (int(gone.sum()), int((np.diff(np.r_[0, gone.astype(int)]) == 1).sum()), bytes(b for b, g in zip(data, gone) if not g))
    return out


def test_repeats_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(repeats, "BUCKET_BYTES", 4096)
    rng = random.Random(3)
    passages = ["".join(rng.choices("abcdé ", k=rng.randint(60, 400))) for _ in range(12)]
    texts = ["".join(rng.choices([*passages, "ab" * 90, "q", "xyz" * 50], k=rng.randint(0, 6))) for _ in range(120)]
    docs = list(enumerate(texts))
    df = spark.createDataFrame(docs, "doc_id bigint, text string").repartition(5)
    spans = {r.key: r.spans for r in repeats.repeated_spans(df).collect()}
    for doc_id, (removed, runs, kept) in brute_repeats(docs).items():
        found = repeats.merge_spans(np.array(spans[doc_id]) if doc_id in spans else None)
        assert (sum(b - a for a, b in found), len(found), repeats.cut(texts[doc_id].encode(), found)) == (removed, runs, kept)


def test_removing_repeats_keeps_all_rows_and_columns(spark, odd_docs):
    out = repeats.remove_repeats(odd_docs)
    assert out.columns == odd_docs.columns
    rows = {r.doc_id: r.text for r in out.collect()}
    assert len(rows) == 11 and rows[0] is None and rows[1] == "" and rows[4] == rows[6] == "one"
    assert rows[8].endswith("end") and len(rows[8]) < 110 and len(rows[9]) < 110
    assert repeats.remove_repeats(odd_docs.limit(0)).count() == 0


def test_only_documents_emptied_by_the_cut_go(spark):
    text = " ".join(f"word{k}" for k in range(100))
    docs = spark.createDataFrame([(1, text), (2, text), (3, ""), (4, "  "), (5, None)], "doc_id bigint, text string")
    left = corpus_pipeline.cut_repeats(spark, docs, "")
    assert left.columns == ["doc_id", "text", "n_chars"] and {r.doc_id for r in left.collect()} == {1, 3, 4, 5}


def jaccard(a: str, b: str) -> float:
    grams = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} for w in (a.split(), b.split())]
    return len(grams[0] & grams[1]) / len(grams[0] | grams[1])


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(4)
    texts = []
    for _ in range(25):
        words = [f"w{rng.randint(0, 400)}" for _ in range(rng.randint(3, 150))]
        for _ in range(rng.randint(1, 5)):
            copy = list(words)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = "edit"
            texts.append(" ".join(copy))
    near = np.array([[i != j and jaccard(a, b) >= 0.8 for j, b in enumerate(texts)] for i, a in enumerate(texts)])
    lowest = np.arange(len(texts))
    for _ in texts:
        lowest = np.minimum(lowest, np.where(near, lowest, len(texts)).min(1))
    out = near_duplicates.similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    assert sorted(map(tuple, out.collect())) == [(i, int(lowest[i]), int(near[i].sum())) for i in range(len(texts))]


def test_near_duplicates_of_odd_rows(spark, odd_docs):
    rows = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates.similar_documents(odd_docs).collect()}
    assert rows == {None: (None, 0), 0: (0, 0), 1: (1, 0), 2: (2, 0), 3: (3, 0), 4: (4, 1), 5: (5, 0), 6: (4, 1), 7: (7, 1), 8: (7, 1), 9: (9, 0)}
    assert {r.doc_id for r in near_duplicates.keep_first_of_similar(odd_docs).collect()} == {None, 0, 1, 2, 3, 4, 5, 7, 9}
    assert near_duplicates.similar_documents(odd_docs.limit(0)).count() == 0


def test_bands_reach_the_target_recall():
    for threshold, recall in itertools.product((0.5, 0.8, 0.9), (0.9, 0.999)):
        bands, rows = near_duplicates.choose_bands(threshold, recall)
        assert bands * rows <= near_duplicates.HASHES and 1 - (1 - threshold**rows) ** bands >= recall


def test_components_of_a_long_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(100, 140)]
    star = [(7, i) for i in range(200, 230)]
    out = components(spark.createDataFrame([*path, *star, (5, 5)], "a bigint, b bigint"))
    assert sorted(map(tuple, out.collect())) == sorted([*((i, 100) for i in range(100, 141)), (7, 7), *((i, 7) for i in range(200, 230))])


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(6)
    centers = rng.normal(size=(40, 16))
    return [(i, (centers[i % 40] + rng.normal(size=16) * (0.05 if i % 3 else 0.6)).tolist()) for i in range(600)]


def test_vector_links_equal_brute_force(spark, vectors):
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, vectors[1][1]), (905, [1.0, 2.0]), (None, vectors[1][1]), (906, [])]
    out = near_vectors.link_vectors(spark.createDataFrame([*vectors, *odd], "vec_id bigint, embedding array<double>"))
    rows = {r.vec_id: r for r in out.collect()}
    ids = [i for i, _ in vectors] + [904]
    x = np.array([v for _, v in vectors] + [vectors[1][1]])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.95
    np.fill_diagonal(near, False)
    found, true = sum(rows[i].n_links for i in ids), int(near.sum())
    assert all(rows[i].n_links <= n for i, n in zip(ids, near.sum(1))) and found >= 0.9 * true > 0
    assert all((rows[i].n_links, rows[i].component_id, rows[i].kept) == (0, i, True) for i in (900, 901, 902, 903, 905, 906))
    assert len(rows) == 608


def test_links_between_tight_clusters_are_found(spark):
    """Every vector has more near copies in its own cluster than there are clusters, and links to the other clusters of its family too."""
    rng = np.random.default_rng(7)
    families = np.repeat(rng.normal(size=(12, 64)), 10 * 12, axis=0)
    x = families + np.repeat(rng.normal(size=(12 * 10, 64)) * 0.19, 12, axis=0) + rng.normal(size=families.shape) * 0.01
    rows = near_vectors.link_vectors(spark.createDataFrame(list(enumerate(x.tolist())), "vec_id bigint, embedding array<double>")).collect()
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.95
    assert {r.vec_id: r.n_links for r in rows} == dict(enumerate((near.sum(1) - 1).tolist()))
    assert {r.component_id for r in rows} == {120 * k for k in range(12)}


def test_single_pairs_are_found_beside_a_large_group(spark):
    """A third of the vectors are near copies of one; the others form pairs just above the threshold."""
    rng = np.random.default_rng(8)
    one, a, b = rng.normal(size=64), rng.normal(size=(2000, 64)), rng.normal(size=(2000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(1, keepdims=True) * a
    b /= np.linalg.norm(b, axis=1, keepdims=True)
    x = np.concatenate([a, 0.952 * a + (1 - 0.952**2) ** 0.5 * b, one + rng.normal(size=(2000, 64)) * 0.01])
    rows = {r.vec_id: r for r in near_vectors.link_vectors(spark.createDataFrame(list(enumerate(x.tolist())), "vec_id bigint, embedding array<double>")).collect()}
    assert sum(rows[i].component_id == rows[i + 2000].component_id == i for i in range(2000)) >= 1998
    assert all(rows[i].n_links == 1999 for i in range(4000, 6000))
