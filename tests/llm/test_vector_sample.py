"""Embeddings whose first rows have no direction."""

from __future__ import annotations

import pytest

from gearlake.llm import neighbours


@pytest.mark.parametrize("failed", [[0.0, 0.0], [None, 1.0], [float("nan"), 1.0], [float("inf"), 1.0]])
def test_links_after_many_failed_vectors(spark, failed):
    rows = [(i, failed) for i in range(neighbours.SAMPLE + 50)] + [(1000, [1.0, 0.0]), (1001, [2.0, 0.1]), (1002, [0.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(1)
    found = {r.vec_id: (r.n_links, r.component_id) for r in neighbours.near_embeddings(table).collect()}
    assert (found[1000], found[1001], found[1002]) == ((1, 1000), (1, 1000), (0, 1002)) and found[0] == (0, 0)
