"""Graph, search and model jobs against brute-force computations on the same inputs."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from gearlake import jobs
from gearlake.operators import graph, search
from gearlake.operators.catalog import newest_parts


@pytest.fixture(scope="module")
def silver(spark, sf01):
    return jobs.silver_of(spark, sf01)


def _edges(silver):
    return [(r["src"], r["dst"]) for r in graph.similar_edges(silver["similar_items"]).collect()]


def test_components_match_union_find(spark, silver):
    edges = _edges(silver)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in list(parent):
        groups[find(n)].append(n)
    want = {n: (min(g), len(g)) for g in groups.values() for n in g}
    got = {r["ref_no"]: (r["component_id"], r["component_size"])
           for r in graph.connected_components(graph.similar_edges(silver["similar_items"])).collect()}
    assert got == want


def test_pagerank_matches_power_iteration(spark, silver):
    edges = sorted(set(_edges(silver)))
    nodes = sorted({n for e in edges for n in e})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = Counter(a for a, _ in edges)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        nxt = np.zeros(n)
        for a, b in edges:
            nxt[idx[b]] += r[idx[a]] / out[a]
        dangling = sum(r[idx[x]] for x in nodes if out[x] == 0)
        nxt = 0.15 / n + 0.85 * (nxt + dangling / n)
        if np.max(np.abs(nxt - r)) < 1e-15:
            r = nxt
            break
        r = nxt
    got = {row["ref_no"]: row["rank"] for row in graph.pagerank(graph.similar_edges(silver["similar_items"])).collect()}
    assert set(got) == set(nodes)
    for x in nodes:
        assert math.isclose(got[x], r[idx[x]], rel_tol=1e-6)
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-9)


def _tokens(s):
    import re
    return [t for t in re.split(r"[^\w]+|_", (s or "").lower()) if t]


def test_recommendations_are_mostly_exact_top_k(spark, silver):
    latest = newest_parts(silver["parts"], ["ref_no", "scraped_at", "make", "title", "description"]).collect()
    docs = {r["ref_no"]: (r["make"], Counter(_tokens((r["title"] or "") + " " + (r["description"] or ""))))
            for r in latest}
    n = len(docs)
    df = Counter(t for _, c in docs.values() for t in c)
    vec = {k: {t: f * (math.log((n + 1) / (df[t] + 1)) + 1) for t, f in c.items()} for k, (_, c) in docs.items()}
    norm = {k: math.sqrt(sum(w * w for w in v.values())) for k, v in vec.items()}

    def cos(a, b):
        return sum(w * vec[b].get(t, 0.0) for t, w in vec[a].items()) / (norm[a] * norm[b])

    got = defaultdict(list)
    for r in search.recommend_similar(silver["parts"], 5).collect():
        got[r["ref_no"]].append((r["similar_ref_no"], r["score"]))
    assert set(got) == {a for a, (make, c) in docs.items() if make is not None and c and
                        any(b != a and docs[b][0] == make and cos(a, b) > 0 for b in docs)}
    hits = total = 0
    for a, recs in got.items():
        make = docs[a][0]
        scores = sorted((cos(a, b) for b in docs if b != a and docs[b][0] == make), reverse=True)
        kth = scores[min(4, len(scores) - 1)]
        assert len(recs) == min(5, sum(s > 0 for s in scores)) and all(s >= kth - 1e-9 for _, s in recs)
        for b, s in recs:
            assert math.isclose(s, cos(a, b), abs_tol=1e-6)
            hits += s >= kth - 1e-9
            total += 1
    assert total > 0 and hits / total >= 0.9


def test_pagerank_sends_no_ranks_through_the_driver(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a"), ("a", "d")], "src string, dst string")
    ranks = graph.pagerank(edges, tol=10.0)  # one round
    assert ranks.count() == 4
    plan = ranks._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
