"""What ingest runs and quality checks leave behind: audit rows, accepted and quarantined snapshots."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gearlake import jobs
from gearlake.operators import quality
from gearlake.operators.silver import priced_parts
from gearlake.operators.snapshots import snapshots


def batch(spark, rows):
    return spark.createDataFrame([(r,) for r in rows], "record string")


def test_quality_results_keep_the_snapshots(spark, sf001):
    listings = priced_parts(snapshots(jobs.bronze_of(spark, sf001)))
    checked = quality.quality_rules(listings)
    assert set(listings.columns) < set(checked.columns)
    assert checked.where("accepted != (size(failures) = 0)").count() == 0
    assert {r.accepted for r in checked.select("accepted").distinct().collect()} == {True, False}
