"""Alerts on saved searches against catalog search, one search at a time. Listings and searches are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gearlake.operators.alerts import matching_searches
from gearlake.operators.catalog import catalog_filter, like_pattern, like_patterns

MAKES = ["TOYOTA", "Toyota Motor", "nissan", None, "", "a%b", "A\\b", "é"]
SEARCHES = [(1, "toyota", "vitz", 60), (2, "TOYOTA", "vitz", 60), (3, "", None, 40), (4, None, "", None), (5, "t_y%a", "i", 90), (6, "a\\%b", "", 90),
            (7, "a\\b", None, 90), (8, "%", "x", 90), (9, "\\", None, 90), (10, "É", None, 90), (11, "motor", "VITZ RS", 30)]


@pytest.fixture(scope="module")
def listings(spark):
    rows = [(f"P{i % 40}", dt.datetime(2026, 1, 1 + i // 12, i % 12), MAKES[i % 40 % 8], ["Vitz", "Vitz RS", None, "X-Trail"][i % 5 % 4],
             None if i % 11 == 0 else float(20 + 7 * i % 80)) for i in range(240)]
    return spark.createDataFrame(rows, "ref_no string, scraped_at timestamp, make string, model string, current_price double") \
        .withColumn("current_price", F.col("current_price").cast("decimal(12,2)"))


@pytest.fixture(scope="module")
def searches(spark):
    return spark.createDataFrame(SEARCHES, "search_id long, make string, model string, max_price int")


def rows(frame):
    return sorted(tuple(r) for r in frame.select("search_id", "ref_no", "scraped_at", "current_price").collect())


def test_patterns_of_a_column(spark):
    values = ["", "a", "%", "\\", "\\\\", "\\\\\\", "a\\b", "a\\\\b", "\\%\\_\\x", "x\\", "\\a\\b", "\\\\%", "\\\\\\%a\\"]
    found = spark.createDataFrame([(v,) for v in values], "v string").select("v", like_patterns(F.col("v")).alias("p")).collect()
    assert {r.v: r.p for r in found} == {v: like_pattern(v) for v in values}


def test_same_matches_as_catalog_search(listings, searches):
    expected = []
    for search_id, make, model, most in SEARCHES:
        first = {}
        for r in catalog_filter(listings, make=make, model=model, max_price=most).collect():
            if r.ref_no not in first or r.scraped_at < first[r.ref_no][0]:
                first[r.ref_no] = r.scraped_at, r.current_price
        expected += [(search_id, ref, *f) for ref, f in first.items()]
    assert rows(matching_searches(listings, searches)) == sorted(expected)
