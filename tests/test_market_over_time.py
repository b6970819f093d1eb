"""Measures over time: laws that hold between jobs, and the monitored price model against plain Python."""

from __future__ import annotations

import statistics
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from gearlake import jobs
from gearlake.operators import retrain
from gearlake.operators.silver import priced_parts
from gearlake.operators.snapshots import snapshots


def test_gone_listings_are_those_removed(spark, sf01):
    gone = jobs.time_on_market(spark, sf01).agg(F.sum("gone"), F.sum("listings")).first()
    removed = jobs.marketplace_kpis(spark, sf01).agg(F.sum("removed_listings"), F.sum("new_listings")).first()
    assert tuple(gone) == tuple(removed)


def test_last_week_of_the_index_covers_all_priced_listings(spark, sf01):
    index = jobs.listing_price_index(spark, sf01)
    last = index.where(F.col("week_start") == index.agg(F.max("week_start")).first()[0]).agg(F.sum("listings")).first()[0]
    assert last == jobs.latest_snapshot(spark, sf01).where("current_price is not null").count()


def test_monitored_price_model(spark, sf01):
    rows = [tuple(r) for r in jobs.monitor_price_model(spark, sf01).orderBy("month").collect()]
    assert rows == [tuple(r) for r in jobs.monitor_price_model(spark, sf01).orderBy("month").collect()]

    months = defaultdict(list)
    for r in retrain.first_prices(priced_parts(snapshots(jobs.bronze_of(spark, sf01)))).collect():
        months[r.month].append((float(r.price), r.attributes))
    before, previous = list(months[min(months)]), None
    for (month, train, test, error, baseline, alert), expected in zip(rows, sorted(months)[1:], strict=True):
        now = months[expected]
        table = np.zeros((len(before), retrain.WIDTH))
        for i, (_, attributes) in enumerate(before):
            table[i, attributes] = 1
        pull = np.full(retrain.WIDTH, retrain.SHRINK)
        pull[0] = 1e-9
        weights = np.linalg.solve(table.T @ table + np.diag(pull), table.T @ np.log1p([p for p, _ in before]))
        median = statistics.median(p for p, _ in before)
        assert (month, train, test) == (expected, len(before), len(now))
        assert abs(error - np.mean([abs(p - np.expm1(weights[a].sum())) for p, a in now])) < 0.02
        assert abs(baseline - np.mean([abs(p - median) for p, _ in now])) < 1e-6
        assert alert == (previous is not None and error > 1.2 * previous)
        previous, before = error, before + now
    trained = [r for r in rows if r[1] >= 100]
    assert sum(r[2] * r[3] for r in trained) <= 0.9 * sum(r[2] * r[4] for r in trained)
