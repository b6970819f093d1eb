"""Physical plans: no cartesian products or nested-loop joins, no row-at-a-time Python, pushed-down scans."""

from __future__ import annotations

import pytest

from gearlake import jobs

READ_ONLY = ["silver_parts", "silver_shipping", "parts_summary", "shipping_summary", "latest_snapshot",
             "search_listings", "search_envelope", "listing_detail", "pricing_kpis", "price_anomalies", "price_trends",
             "listing_lifecycle", "marketplace_kpis", "inventory_top", "product_drilldown", "cheapest_shipping",
             "enrich_generations", "fx_normalized_prices", "listing_features", "dedup_snapshots", "validate_listings",
             "batch_delivery_report", "forecast_volume", "feature_drift", "text_search"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_cartesian_or_python(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, f"{name}: {bad}"


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(jobs.late_arrivals(spark, sf001))
    assert "raw_json" not in plan and "ReadSchema: struct<scraped_at:timestamp,ingested_at:timestamp>" in \
        jobs.late_arrivals(spark, sf001)._jdf.queryExecution().explainString(
            spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


def test_search_is_one_top_k(spark, sf001):
    plan = _plan(jobs.search_listings(spark, sf001))
    assert "TakeOrderedAndProject" in plan
