"""Whitening and compression of vectors against plain versions in Python's integers."""

from __future__ import annotations

import math
import random
from itertools import product

import numpy as np
import pytest

from strata.llm import queries, vector_codes, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, id int, vector string, total double"


def made_up_vectors(size: int, rows: int, seed: int = 3) -> list[list[float] | None]:
    """Clusters, exact copies, ties, and vectors that hold no numbers."""
    r = random.Random(seed)
    centres = [[r.uniform(-1, 1) for _ in range(size)] for _ in range(6)]
    vectors = [[x + r.gauss(0, 0.05 + 0.2 * (k % 3)) for x in centres[k % 6]] for k in range(rows)]
    vectors[5:40] = [vectors[4]] * 35
    bad = [None, [None, *vectors[0][1:]], [math.nan, *vectors[0][1:]], [math.inf, *vectors[0][1:]]]
    return bad[:2] + vectors + bad[2:]


def table(spark, vectors):
    rows = [(1000 - k * 3, v, k % 3 or None, 1, "x", 0.5) for k, v in enumerate(vectors)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def kept(vectors, scale: int, offset: int = 0) -> dict[int, tuple[int, ...]]:
    """{id: whole numbers} of the vectors that count."""
    finite = {1000 - k * 3: np.float32(v) for k, v in enumerate(vectors) if v is not None and None not in v and np.isfinite(v).all()}
    return {i: tuple(math.floor(scale * float(x)) + offset for x in v) for i, v in finite.items()}


def test_whitening(spark):
    vectors = made_up_vectors(6, 150)
    x = kept(vectors, 64, 1_000_000)
    fit = sorted(set(x.values()))
    n, sums = len(fit), [sum(c) for c in zip(*fit, strict=True)]
    centred = np.array(fit, float) - np.array(sums) / n
    spread = centred.T @ centred / n
    values = np.linalg.eigvalsh(spread)[::-1]
    found = {r["id"]: r for r in whitening.whiten(table(spark, vectors), components=4).collect()}
    assert found.keys() == x.keys()
    for i, row in found.items():
        assert row["n"] == n and int(row["deviation"]) == sum((n * a - s) ** 2 for a, s in zip(x[i], sums, strict=True))
        assert row["explained"] == pytest.approx((values[:4] / values.sum()).tolist(), rel=1e-9)
        assert row["identity_error"] < 1e-9
    # Whitened values of the distinct vectors: mean 0, unit variance, no correlation, along eigenvectors.
    of = {x[i]: row["whitened"] for i, row in found.items()}
    w = np.array([of[v] for v in fit])
    assert np.allclose(w.T @ w / n, np.eye(4)) and np.allclose(w.mean(axis=0), 0)
    axes = centred.T @ w / n / np.sqrt(values[:4])
    assert np.allclose(spread @ axes, axes * values[:4])


def test_covariances_of_huge_numbers_are_exact(spark):
    vectors = [[float(1 << 20) * a, 1.0 * b] for a, b in product([-1, 1], [0, 1])]
    rows = spark.createDataFrame([(k, v) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = whitening.whiten(rows).collect()
    assert {int(r["deviation"]) for r in found} == {(4 << 26) ** 2 + (4 * 64 // 2) ** 2}
    assert all(abs(abs(w) - 1) < 1e-9 for r in found for w in r["whitened"])


def test_whitening_of_nothing_and_of_one_vector(spark):
    vectors = made_up_vectors(6, 50)
    assert whitening.whiten(table(spark, vectors).limit(0)).collect() == []
    same = whitening.whiten(table(spark, [vectors[10]] * 3)).collect()
    assert [(r["n"], int(r["deviation"]), r["whitened"]) for r in same] == [(1, 0, [])] * 3


def test_hilbert_curve_visits_neighbours():
    points = np.array(list(product(range(8), repeat=3)))
    keys = vector_codes.hilbert_keys(points, 3)
    assert sorted(keys.tolist()) == list(range(512))
    steps = np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(axis=1)
    assert (steps == 1).all()


def plain_codes(x: dict[int, tuple[int, ...]], parts: int, entries: int, rounds: int):
    size = len(next(iter(x.values()))) // parts
    cut = {i: [v[p * size : (p + 1) * size] for p in range(parts)] for i, v in x.items()}
    books = [[cut[i][p] for i in sorted(x)[:entries]] for p in range(parts)]

    def best(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry, strict=True)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members: dict[int, list] = {}
            for v in cut.values():
                members.setdefault(best(v[p], book)[1], []).append(v[p])
            books[p] = [tuple(sum(c) // len(members[k]) for c in zip(*members[k], strict=True)) if k in members else e for k, e in enumerate(book)]
    return {i: [best(v[p], books[p]) for p in range(parts)] for i, v in cut.items()}, books


@pytest.mark.parametrize("entries, block", [(9, 12), (300, 2048)])
def test_codes(spark, monkeypatch, entries, block):
    monkeypatch.setattr(vector_codes, "BLOCK_NUMBERS", block)
    vectors = made_up_vectors(12, 200)
    expected, books = plain_codes(kept(vectors, 1024), 4, entries, 3)
    found, found_books = vector_codes.compress(table(spark, vectors), entries=entries, rounds=3)
    assert [[tuple(e) for e in book.tolist()] for book in found_books] == books
    assert {r["id"]: (r["codes"], r["error"]) for r in found.collect()} == {
        i: ([k for _, k in v], sum(d for d, _ in v)) for i, v in expected.items()
    }


def test_codes_of_nothing_repeated_rows_and_large_numbers(spark):
    vectors = made_up_vectors(8, 60)
    rows = table(spark, vectors)
    assert vector_codes.compress(rows.limit(0))[0].collect() == []
    once = {r["id"]: r["error"] for r in vector_codes.compress(rows, entries=70)[0].collect()}
    twice = vector_codes.compress(rows.union(rows), entries=140)[0].collect()
    assert len(twice) == len(once) == 60 and set(once.values()) == {0} and {r["error"] for r in twice} == {0}
    large = [[2.5e5 * (k % 7), -1e6, 0.0, 1.0 * k] for k in range(40)]
    expected, _ = plain_codes(kept(large, 1024), 4, 5, 4)
    found = vector_codes.compress(table(spark, large), entries=5)[0].collect()
    assert {r["id"]: r["error"] for r in found} == {i: sum(d for d, _ in v) for i, v in expected.items()}


def test_labels_share_their_errors(spark, odd_dir):
    rows = queries.embedding_codes(spark, odd_dir).collect()
    labels = dict(spark.read.parquet(f"{odd_dir}/embeddings.parquet").select("vec_id", "label").collect())
    errors: dict = {}
    for r in rows:
        errors[labels[r["vec_id"]]] = errors.get(labels[r["vec_id"]], 0) + r["error"]
    assert rows and all(r["label_error"] == errors[labels[r["vec_id"]]] and len(r["code"]) == 8 for r in rows)


def test_one_row_per_embedding_and_component(spark, odd_dir):
    rows = queries.whitened_embeddings(spark, odd_dir).collect()
    assert {r["component"] for r in rows} == set(range(1, 17)) and len(rows) == 16 * len({r["vec_id"] for r in rows})
    assert max(r["identity_error"] for r in rows) < 1e-4 and all(r["deviation"] > 0 for r in rows)
