"""Links found by walking pairs of trees against comparing all pairs; the vectors are made up."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from gearlake.llm import neighbours


@pytest.mark.parametrize("leaf, block", [(1, 64), (4, 100), (256, 1024)])
@pytest.mark.parametrize("spread", [0.001, 0.02, 0.04, 1.0])
def test_dense_groups_and_lone_vectors(monkeypatch, leaf, block, spread):
    monkeypatch.setattr(neighbours, "LEAF", leaf)
    monkeypatch.setattr(neighbours, "BLOCK", block)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(3, 16)) / 4
    points = np.concatenate([c + spread * rng.normal(size=(90, 16)) for c in centres] + [rng.normal(size=(130, 16))])
    points = (points / np.linalg.norm(points, axis=1, keepdims=True))[rng.permutation(400)]
    table = pd.DataFrame({"vec_id": np.arange(400), "vector": [p.tobytes() for p in points], "side": np.arange(400) % 2, "both": True})
    linked, label = points @ points.T >= 0.95, np.arange(400)
    for _ in range(400):
        label = np.array([label[row].min() for row in linked])
    alone = neighbours._linked(table.assign(side=0, both=False), 0.95).set_index("vec_id")
    assert alone["links"].reindex(range(400), fill_value=0).tolist() == linked.sum(axis=1).tolist()
    group = {i: i for i in range(400)} | alone["root"].to_dict()
    assert len({(label[i], group[i]) for i in range(400)}) == len(set(label.tolist()))
    across = neighbours._linked(table, 0.95).groupby("vec_id")["links"].sum().reindex(range(400), fill_value=0)
    assert across.tolist() == [linked[i, (np.arange(400) - i) % 2 == 1].sum() for i in range(400)]
