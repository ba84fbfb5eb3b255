"""Vector operators against brute force, with unusable and repeated vectors."""

from __future__ import annotations

import numpy as np
import pytest

from blotter.llm.near_vectors import near_vectors
from blotter.llm.nearest_vectors import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def vectors(spark):
    x = np.random.default_rng(5).normal(size=(300, 16)).astype(np.float32)
    x[100:110] = x[0]
    x[110:120] = x[1] + 0.02 * x[110:120]
    rows = [(i, v.tolist(), i % 1) for i, v in enumerate(x)]
    rows += [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] * 16, 0), (903, x[0].tolist(), None)]
    return spark.createDataFrame(rows, SCHEMA).cache(), x.astype(float)


def test_nearest_vectors_are_mostly_found(vectors):
    table, x = vectors
    table = table.where("vec_id < 900")
    found = {}
    for r in nearest_vectors(table, table.where("vec_id % 20 = 0"), 10).collect():
        found.setdefault(r["query_id"], set()).add(r["vec_id"])
    hits = 0
    for q in range(0, 300, 20):
        order = [i for i in np.lexsort((np.arange(300), -(x * x[q]).sum(axis=1))) if i != q][:10]
        hits += len(found[q] & set(order))
    assert hits >= 0.9 * 150


def recall(spark, x: np.ndarray, queries: np.ndarray) -> float:
    """Share of the 20 nearest that are found; every query must get 20 rows, or all others in a smaller table."""
    x, queries = x.astype(np.float32), queries.astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    asked = spark.createDataFrame([(-1 - i, v.tolist()) for i, v in enumerate(queries)], table.schema)
    found = {}
    for r in nearest_vectors(table, asked).collect():
        found.setdefault(-1 - r["query_id"], set()).add(r["vec_id"])
    count = min(20, len(x))
    assert [len(found[i]) for i in range(len(queries))] == [count] * len(queries)
    return np.mean([len(found[i] & set(np.argsort(-(x @ q))[:count])) / count for i, q in enumerate(queries)])


@pytest.mark.parametrize("spread, longest", [(0.0, 1), (0.5, 1), (0.0, 100)])
def test_neighbours_are_found_whatever_the_lengths(spark, spread, longest):
    r = np.random.default_rng(8)
    x = r.normal(size=(9000, 64))
    x *= np.exp(spread * r.normal(size=(9000, 1))) / np.linalg.norm(x, axis=1, keepdims=True)
    x[7] *= longest
    assert recall(spark, x, r.normal(size=(100, 64))) > 0.95


def test_small_tables_are_compared_whole(spark):
    r = np.random.default_rng(9)
    assert recall(spark, r.normal(size=(15, 64)), r.normal(size=(30, 64))) == 1


def test_queries_far_from_all_vectors_get_their_neighbours(spark):
    r = np.random.default_rng(10)
    x = r.normal(size=(6000, 16)) * 0.05 + np.eye(16)[0]
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    assert recall(spark, x, -x[:20]) > 0.95


def test_links_within_a_label(vectors):
    table, x = vectors
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.98).sum(axis=1) - 1
    found = {r["vec_id"]: r for r in near_vectors(table).collect()}
    assert [found[i]["n_links"] for i in range(300)] == links.tolist()
    assert [found[i]["component_id"] for i in (105, 115, 900, 901, 902, 903)] == [0, 1, 900, 901, 902, 903]
