"""Every job with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from gearlake import jobs
from gearlake.operators import reference_sql
from tests.oracle import assert_same_rows

REFERENCE = reference_sql()
FLOATS = {"avg_price", "avg_rating", "share", "stddev_price", "cv", "max_lag_hours", "mean_lag_hours", "mean_price",
          "usd_per_unit", "current_price_usd", "discount_ratio", "completeness", "accuracy", "consistency", "failed_share",
          "mean_min_days", "mean_max_days", "predicted_count", "age_days", "shipping_ratio", "group_median", "robust_z",
          "median_price", "bargain_share", "mean_rating", "verified_share", "moving_mean_7d", "mean_age_days",
          "price_index"}


@pytest.mark.parametrize("name", sorted(REFERENCE))
@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, dataset):
    sf_dir = os.path.join(data_root, dataset)
    if not os.path.isdir(sf_dir):
        pytest.skip(f"{dataset} not present")
    result = getattr(jobs, name)(spark, sf_dir)
    assert_same_rows(result, sf_dir, REFERENCE[name], FLOATS)
