"""Approximate aggregates stay within their stated tolerance of the exact values."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from gearlake import jobs


@pytest.mark.parametrize("dataset", ["sf0.01", "sf0.1"])
def test_daily_distinct_listings(spark, data_root, dataset):
    sf_dir = os.path.join(data_root, dataset)
    bronze = spark.read.parquet(os.path.join(sf_dir, "listings_raw.parquet")).where(F.col("ref_no").isNotNull())
    exact = {r["d"]: (r["rows"], r["n"]) for r in bronze.groupBy(F.to_date("scraped_at").alias("d"))
             .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("ref_no").alias("n")).collect()}
    got = {r["scrape_date"]: (r["rows"], r["approx_listings"])
           for r in jobs.approx_distinct_listings_daily(spark, sf_dir).collect()}
    assert set(got) == set(exact)
    for day, (rows, n) in exact.items():
        assert got[day][0] == rows
        est = got[day][1]
        assert est == n if n < 100 else abs(est - n) <= 0.05 * n
