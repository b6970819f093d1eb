"""Exact vector search against a full sort in numpy; all vectors are made up."""

from __future__ import annotations

import numpy as np
import pytest

from gearlake.operators.vectors import semantic_search


def full_sort(rows, query, k):
    query = np.array(query) / np.linalg.norm(query)
    usable = [(i, np.array(v, float)) for i, v in rows if v and len(v) == len(query) and None not in v
              and np.isfinite(v).all() and any(v)]
    scored = sorted((-round(float(v / np.abs(v).max() @ query / np.linalg.norm(v / np.abs(v).max())), 9), i) for i, v in usable)
    return [(rank, i, -s) for rank, (s, i) in enumerate(scored[:k], 1)]


@pytest.mark.parametrize("k", [1, 7, 500])
def test_equals_a_full_sort(spark, k):
    rng = np.random.default_rng(2)
    rows = [(i, rng.integers(-2, 3, 4).astype(float).tolist()) for i in range(300)]  # few directions, so many ties
    rows += [(400, None), (401, []), (402, [1.0]), (403, [None, 1.0, 1.0, 1.0]), (404, [float("nan")] * 4), (405, [float("inf")] * 4),
             (406, [0.0] * 4), (407, [1e300, 1e300, 0.0, 0.0]), (408, [1e-300, 0.0, 0.0, 1e-300]), rows[5]]
    items = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(5)
    query = [3.0, 1.0, 0.0, -1.0]
    found = lambda q: [tuple(r) for r in semantic_search(items, q, k).orderBy("rank").collect()]
    assert found(query) == full_sort(rows, query, k) == found([7 * x for x in query])


def test_default_query_and_errors(spark):
    items = spark.createDataFrame([(1, [0.0, 0.0]), (3, [1.0, 0.0]), (2, [0.0, 2.0])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in semantic_search(items).collect()] == [(1, 2, 1.0), (2, 3, 0.0)]
    assert semantic_search(items.where("vec_id = 1")).collect() == []
    with pytest.raises(ValueError):
        semantic_search(items, [0.0, 0.0])
