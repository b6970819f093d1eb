"""Recommendations of similar listings, compared block by block. The listings are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import pytest

from gearlake.operators import search

# Two words that all listings have, one that a few share, and several that only two or three have.
WORDS = {f"P{n:02}": ["used", "part", f"kind{n % 5}", *(f"code{(n + s) % 60}x{s}" for s in range(n % 9))] for n in range(60)}
WORDS |= {"P60": WORDS["P07"], "P61": WORDS["P07"]}  # equal texts
MAKES = {ref: "Lone" if ref == "P59" else "Make" for ref in WORDS}


def expected(k: int) -> dict:
    df = Counter(t for words in WORDS.values() for t in set(words))
    vectors = {}
    for ref, words in WORDS.items():
        w = {t: n * (math.log((len(WORDS) + 1) / (df[t] + 1)) + 1) for t, n in Counter(words).items()}
        norm = math.sqrt(sum(x * x for x in w.values()))
        vectors[ref] = {t: x / norm for t, x in w.items()}
    cosine = lambda a, b: round(sum(x * vectors[b].get(t, 0) for t, x in vectors[a].items()), 9)
    return {(a, n): pair for a in WORDS for n, pair in enumerate(sorted(
        (-cosine(a, b), b) for b in WORDS if b != a and MAKES[a] == MAKES[b])[:k], 1)}


@pytest.mark.parametrize("block, dense", [(1000, 256), (17, 256), (17, 3)])
def test_blocks_give_the_exact_neighbours_without_stored_pairs(spark, monkeypatch, block, dense):
    monkeypatch.setattr(search, "DENSE_TOKENS", dense)
    parts = spark.createDataFrame([(ref, dt.datetime(2026, 7, 16), MAKES[ref], " ".join(words), None) for ref, words in WORDS.items()],
                                  "ref_no string, scraped_at timestamp, make string, title string, description string")
    found = search.recommend_similar(parts, 4, block)
    assert {(r.ref_no, r["rank"]): (round(-r.score, 9), r.similar_ref_no) for r in found.collect()} == expected(4)
    # Listings meet by block: no plan node joins them by their tokens.
    joins = [line for line in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join" in line]
    assert joins and all("make" in line for line in joins)
