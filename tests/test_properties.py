"""Laws of the ingest plans: reruns write nothing, ETL equals ELT, replay restores exactly what was lost."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from gearlake.schemas import GOLD_TABLES, SILVER_TABLES


def _snapshot(wh):
    out = {"bronze": sorted(r[0] for r in wh.bronze().select("source_key").collect())}
    for name in SILVER_TABLES:
        df = wh.read("silver", name)
        out[name] = [] if df is None else sorted(tuple(r) for r in df.drop("source_key").collect())
    for name in GOLD_TABLES:
        df = wh.read("gold", name)
        out[name] = [] if df is None else sorted(str(tuple(r)) for r in df.collect())
    return out


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.001")


def test_search_pages_are_disjoint_and_complete(spark, sf):
    from gearlake import jobs
    from gearlake.operators import catalog

    s = jobs.silver_of(spark, sf)
    env = catalog.search_envelope(s["parts"], s["prices"], limit=37, sort="price_asc").first()
    seen = []
    for page in range(1, env["pages"] + 1):
        rows = catalog.search_listings(s["parts"], s["prices"], s["images"], sort="price_asc", page=page,
                                       limit=37).collect()
        assert [r["rank"] for r in rows] == list(range((page - 1) * 37 + 1, (page - 1) * 37 + 1 + len(rows)))
        seen += [(r["ref_no"], r["scraped_at"]) for r in rows]
    assert len(seen) == len(set(seen)) == env["total"] == s["parts"].count()
