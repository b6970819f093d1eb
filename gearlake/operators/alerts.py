"""Saved searches turned round: which searches does a listing match?

Catalog search runs one search over all listings. Here many searches wait for new listings, so the searches are
indexed instead: each under three letters of its longest text filter. A vehicle (a make with a model) looks up the
letters that occur in it and is held only against the searches found there. Listings share few vehicles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gearlake.operators.catalog import like_patterns
from gearlake.operators.ordered import null_safe_join
from gearlake.plans.warehouse import Warehouse

LETTERS = 3
VEHICLE = ["make", "model"]
ALERT_KEY = ["search_id", "ref_no"]


def _runs(column: str) -> Column:
    """The texts between a filter's wildcards, with length and first letters; each is in every match."""
    texts = F.regexp_extract_all(F.lower(F.coalesce(column, F.lit(""))), F.lit(r"[^%_\\]+"), F.lit(0))
    return F.transform(texts, lambda text: F.struct(F.length(text).alias("length"), F.lit(column).alias("column"),
                                                    F.substring(text, 1, LETTERS).alias("letters")))


def _probe(filters: list[str]) -> Column:
    """Column and first letters of the longest text in a search's filters; '' if there is none."""
    longest = F.array_max(F.concat(*map(_runs, filters)))
    return F.when(longest.isNull(), "").otherwise(F.concat(longest["column"], F.lit(":"), longest["letters"]))


def _parts(column: str, letters: int) -> Column:
    """All parts of a value with so many letters (fewer at its end), as probes."""
    value = F.lower(F.coalesce(column, F.lit("")))
    places = F.when(F.length(value) > 0, F.sequence(F.lit(1), F.length(value))).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.concat(F.lit(f"want_{column}:"), F.substring(value, i, F.lit(letters))))


def matching_searches(listings: DataFrame, searches: DataFrame) -> DataFrame:
    """``search_id, ref_no, scraped_at, current_price``: the earliest snapshot of a listing that each search finds.

    ``searches`` has ``search_id, make, model, max_price`` with the meaning they have in catalog search: filters match
    inside a value in either case, ``%`` and ``_`` are wildcards, an empty or NULL filter or price is none, and NULL
    prices are not found under any ``max_price``. ``listings`` has part snapshots with their prices.
    """
    offers = listings.groupBy("ref_no", *VEHICLE, "current_price").agg(F.min("scraped_at").alias("scraped_at"))
    filters = searches.select(*(F.nullif(c, F.lit("")).alias("want_" + c) for c in VEHICLE), "search_id", "max_price")
    wanted = ["want_" + c for c in VEHICLE]
    index = filters.select(*wanted).distinct().withColumn("probe", _probe(wanted))
    probes = F.array_distinct(F.concat(F.array(F.lit("")), *(_parts(c, n) for c in VEHICLE for n in range(1, LETTERS + 1))))
    vehicles = listings.select(*VEHICLE).distinct().select(*VEHICLE, F.explode(probes).alias("probe"))
    fits = [F.col("want_" + c).isNull() | F.expr(f"coalesce({c} ilike pattern_{c}, false)") for c in VEHICLE]
    found = vehicles.join(index.select("*", *(like_patterns(F.col("want_" + c)).alias("pattern_" + c) for c in VEHICLE)), "probe") \
        .where(fits[0] & fits[1]).select(*VEHICLE, *wanted)
    matches = null_safe_join(null_safe_join(found, filters, wanted), offers, VEHICLE) \
        .where("max_price is null or current_price <= max_price")
    first = F.min(F.struct("scraped_at", "current_price")).alias("first")
    return matches.groupBy(*ALERT_KEY).agg(first).select(*ALERT_KEY, "first.scraped_at", "first.current_price")


def alert_saved_searches(wh: Warehouse, listings: DataFrame, searches: DataFrame) -> int:
    """Store an alert for each search and listing that has none yet; returns their number.

    Given each day's snapshots in turn, or all at once, the stored alerts are the same. A repeat adds none.
    """
    return wh.append_new("alerts", "saved_searches", matching_searches(listings, searches), ALERT_KEY)
