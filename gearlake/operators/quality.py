"""Data-quality rules and scores over silver part snapshots with their prices."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearlake.operators.units import reg_year

KEY = ["ref_no", "scraped_at"]
DEFAULT_AS_OF = _dt.date(2027, 1, 1)
COMPLETENESS_COLUMNS = ["title", "condition", "make", "model", "product_name", "model_code", "reg_year_month",
                        "mileage", "engine_model", "engine_size", "fuel", "drive", "transmission",
                        "genuine_parts_no", "current_price"]


def _saving_checked():
    return (F.col("original_price").isNotNull() & F.col("current_price").isNotNull()
            & F.col("you_save_amount").isNotNull())


def _saving_consistent():
    return (F.col("original_price") - F.col("current_price")) == F.col("you_save_amount")


def rule_columns(as_of: _dt.date = DEFAULT_AS_OF) -> list[tuple[str, F.Column]]:
    """Named rules in order; each column is true when the rule fails."""
    price = F.col("current_price")
    year = reg_year(F.col("reg_year_month"))
    return [
        ("price_positive", price.isNull() | (price <= 0)),
        ("year_not_future", F.coalesce(year > F.lit(as_of.year), F.lit(False))),
        ("saving_consistent", _saving_checked() & ~_saving_consistent()),
    ]


def quality_rules(listings: DataFrame, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Part snapshots with their prices, the names of the rules that each fails (in rule order), and whether it is
    accepted (no failures)."""
    fails = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rule_columns(as_of)]),
                     lambda x: x.isNotNull())
    return listings.select("*", fails.alias("failures")).withColumn("accepted", F.size("failures") == 0)


def quality_scores(parts: DataFrame, prices: DataFrame, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One row: snapshots, completeness (non-NULL share of 15 fields), accuracy, price consistency."""
    rows = parts.join(prices, KEY, "left")
    any_fail = None
    for _, cond in rule_columns(as_of):
        any_fail = cond if any_fail is None else (any_fail | cond)
    filled = sum((F.count(F.col(c)) for c in COMPLETENESS_COLUMNS), F.lit(0))
    n = F.count(F.lit(1))
    checked = F.count(F.when(_saving_checked(), 1))
    return rows.agg(
        n.alias("snapshots"),
        (filled.cast("double") / (n * len(COMPLETENESS_COLUMNS))).alias("completeness"),
        F.avg(F.when(any_fail, 0.0).otherwise(1.0)).alias("accuracy"),
        F.when(checked > 0, F.count(F.when(_saving_checked() & _saving_consistent(), 1)).cast("double") / checked)
        .alias("consistency"))
