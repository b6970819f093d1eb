"""Snapshot de-duplication against a plain-Python comparison of the parsed documents."""

from __future__ import annotations

import json
import os
from collections import defaultdict

import pytest

from gearlake import jobs


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_dedup_matches_python(spark, data_root, dataset):
    sf_dir = os.path.join(data_root, dataset)
    rows = spark.read.parquet(os.path.join(sf_dir, "listings_raw.parquet")).collect()
    chosen = {}
    for r in rows:
        if r["ref_no"] is None:
            continue
        k = (r["ref_no"], r["scraped_at"])
        if k not in chosen or r["source_key"] < chosen[k]["source_key"]:
            chosen[k] = r
    by_ref = defaultdict(list)
    for (ref, ts), r in chosen.items():
        doc = json.loads(r["raw_json"])
        doc.pop("url", None)
        doc.pop("scraped_at", None)
        by_ref[ref].append((ts, r["source_key"], doc))
    want = {}
    for ref, snaps in by_ref.items():
        snaps.sort(key=lambda x: x[0])
        current = None
        for ts, key, doc in snaps:
            if current is None or doc != current[2]:
                current = [ts, key, doc, 1]
                want[(ref, ts)] = current
            else:
                current[3] += 1
    want = {k: (v[1], v[3]) for k, v in want.items()}
    got = {(r["ref_no"], r["scraped_at"]): (r["source_key"], r["run_length"])
           for r in jobs.dedup_snapshots(spark, sf_dir).collect()}
    assert got == want
