"""Embedding operators against brute force, on vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from fleetlens.llm import ann, embedding_dedup

ODD = [None, [0.0] * 8, [float("nan")] * 8, [None] + [1.0] * 7]
SCHEMA = "vec_id long, embedding array<double>, label int"


def vectors(n: int) -> np.ndarray:
    rng = np.random.default_rng(3)
    own = rng.normal(size=(n // 4, 8))
    return np.concatenate((own, own, own + rng.normal(size=own.shape) * 0.05, rng.normal(size=(n - 3 * len(own), 8))))


@pytest.mark.parametrize("most", [4096, 10])
def test_links_equal_brute_force(spark, monkeypatch, most):
    monkeypatch.setattr(embedding_dedup, "TASK_VECTORS", most)
    points = vectors(80)
    labels = [i % 20 % 3 for i in range(80)]
    rows = [(i, p.tolist(), label) for i, (p, label) in enumerate(zip(points, labels, strict=True))]
    odd = [(100 + i, x, 1) for i, x in enumerate(ODD)] + [(110, points[0].tolist(), None)]
    near = embedding_dedup.unit(points) @ embedding_dedup.unit(points).T >= 0.98
    near &= np.equal.outer(labels, labels)
    got = {r.vec_id: r for r in embedding_dedup.linked_vectors(spark.createDataFrame(rows + odd, SCHEMA)).collect()}
    assert [got[i].n_links for i in range(80)] == (near.sum(axis=1) - 1).tolist()
    reach = np.linalg.matrix_power(near.astype(int), 6) > 0
    assert [got[i].component_id for i in range(80)] == reach.argmax(axis=1).tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i, *_ in odd)


def test_links_of_vectors_that_share_a_direction(spark):
    rng = np.random.default_rng(5)
    shared = np.full(64, 3 / 8)
    own = embedding_dedup.unit(shared + embedding_dedup.unit(rng.normal(size=(300, 64))))
    near = embedding_dedup.unit(own + 0.18 * embedding_dedup.unit(rng.normal(size=own.shape)))
    points = np.concatenate((own, near))
    rows = [(i, p.tolist(), 0) for i, p in enumerate(points)]
    got = sorted(embedding_dedup.linked_vectors(spark.createDataFrame(rows, SCHEMA)).collect())
    assert [r.n_links for r in got] == ((points @ points.T >= 0.98).sum(axis=1) - 1).tolist()


@pytest.mark.parametrize(("most", "recall"), [(8192, 1), (400, 1), (8192, 0.95), (400, 0.95)])
def test_nearest_vectors(spark, monkeypatch, most, recall):
    monkeypatch.setattr(ann, "TASK_VECTORS", most)
    points = vectors(1200)
    rows = [(i, p.tolist(), 0) for i, p in enumerate(points)] + [(2000 + 20 * i, x, 0) for i, x in enumerate(ODD)]
    table = spark.createDataFrame(rows, SCHEMA)
    found: dict[int, list[int]] = {}
    for r in ann.search_vectors(table, table.where("vec_id % 20 = 0"), k=5, parts=8, recall=recall).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
        assert abs(r.score - points[r.query_id] @ points[r.vec_id]) < 1e-9
    right = 0
    for i in range(0, 1200, 20):
        score = (points * points[i]).sum(axis=1)
        score[i] = -np.inf
        right += len(set(np.lexsort((np.arange(1200), -score))[:5].tolist()) & set(found[i]))
    assert set(found) == set(range(0, 1200, 20))
    assert right / 300 >= (1.0 if recall == 1 else 0.9)


def test_nearest_of_no_vectors(spark):
    table = spark.createDataFrame([(1, None, 0), (20, [0.0] * 8, 0)], SCHEMA)
    for vectors in (table, table.limit(0)):
        assert ann.search_vectors(vectors, vectors).count() == 0
