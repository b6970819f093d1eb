"""The four gold summaries, recomputed in full from silver.

Every aggregate is a hash aggregate with a partial (map-side) phase, so a reference holding a large
share of all rows is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gearlake.functions.values import utc_date

PART_DESCRIPTION = ["ref_no", "title", "make", "model", "product_name", "model_code", "reg_year_month", "mileage",
                    "engine_model", "engine_size", "fuel", "drive", "transmission", "genuine_parts_no"]


def exact_mean(c) -> F.Column:
    """Mean of non-NULL values: exact decimal sum divided by the count, as a double."""
    c = F.col(c) if isinstance(c, str) else c
    return (F.sum(c).cast("double") / F.count(c)).cast("double")


def daily_price_summary(prices: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Every price snapshot with its UTC scrape date; no aggregation. Readers sort by date desc, ref_no."""
    return prices.select("ref_no", utc_date("scraped_at").alias("scrape_date"), "current_price", "original_price",
                         "you_save_percent", "is_bargain", "scraped_at", *by)


def shipping_cost_by_port(shipping: DataFrame) -> DataFrame:
    """Per (port, method), NULLs as their own groups: all-row count and price mean, min and max."""
    return shipping.groupBy("destination_port", "freight_method").agg(
        F.count(F.lit(1)).alias("option_count"), exact_mean("price").alias("avg_price"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"))


def parts_summary(parts: DataFrame, images: DataFrame, reviews: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per distinct part description: image and review counts and mean rating over all snapshots of its ref.

    Children are aggregated per ``ref_no`` first, then joined to the distinct descriptions, which avoids
    the parts x images x reviews fan-out of a join-then-count-distinct plan and gives the same result.
    ``by``: columns of all three tables to summarise apart.
    """
    key = [*by, "ref_no"]
    desc = parts.select(*by, *PART_DESCRIPTION).distinct()
    img = images.groupBy(*key).agg(F.count(F.lit(1)).alias("image_count"))
    rev = reviews.groupBy(*key).agg(F.count(F.lit(1)).alias("review_count"),
                                    F.avg(F.col("rating").cast("double")).alias("avg_rating"))
    return (desc.join(img, key, "left").join(rev, key, "left")
            .select(*by, *PART_DESCRIPTION, F.coalesce("image_count", F.lit(0)).cast("long").alias("image_count"),
                    F.coalesce("review_count", F.lit(0)).cast("long").alias("review_count"), "avg_rating"))


def shipping_summary(shipping: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per reference (and ``by``) over all snapshots: distinct ports and methods, price mean, min and max."""
    return shipping.groupBy(*by, "ref_no").agg(
        F.count_distinct("destination_port").alias("port_count"),
        F.count_distinct("freight_method").alias("method_count"),
        exact_mean("price").alias("avg_price"), F.min("price").alias("min_price"), F.max("price").alias("max_price"))


def gold_tables(silver: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """All four gold summaries from a dict of silver tables."""
    return {
        "daily_price_summary": daily_price_summary(silver["prices"]),
        "shipping_cost_by_port": shipping_cost_by_port(silver["shipping_options"]),
        "parts_summary": parts_summary(silver["parts"], silver["images"], silver["reviews"]),
        "shipping_summary": shipping_summary(silver["shipping_options"]),
    }


def gold_history(silver: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The gold summaries after each of several runs, from silver tables with the ``run`` that wrote each row.

    A row holds after the run ``since`` and all later ones before the run ``until`` (NULL: it still holds). So rows
    that a run leaves as they were are there once, not once a run.
    """
    one = Window.partitionBy("ref_no").orderBy("since")
    spans = (silver["parts"].select("ref_no", F.col("run").alias("since")).distinct()
             .withColumn("until", F.lead("since").over(one)))
    # What was known of a reference after each run that brought a snapshot of it.
    known = {name: silver[name].join(spans.drop("until"), "ref_no").where("run <= since")
             for name in ("parts", "images", "reviews", "shipping_options")}
    by = ("since",)
    return {
        "daily_price_summary": daily_price_summary(silver["prices"], ("run",))
        .withColumnRenamed("run", "since").withColumn("until", F.lit(None).cast("string")),
        "shipping_cost_by_port": _port_cost_history(silver["shipping_options"]),
        "parts_summary": parts_summary(known["parts"], known["images"], known["reviews"], by).join(spans, ["ref_no", *by]),
        "shipping_summary": shipping_summary(known["shipping_options"], by).join(spans, ["ref_no", *by]),
    }


def _port_cost_history(shipping: DataFrame) -> DataFrame:
    """:func:`shipping_cost_by_port` after each run, added up from the figures of single runs."""
    key = ["destination_port", "freight_method"]
    runs = shipping.groupBy("run", *key).agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("total"),
                                             F.count("price").alias("priced"), F.min("price").alias("low"),
                                             F.max("price").alias("high"))
    so_far = Window.partitionBy(*key).orderBy("run")
    mean = F.sum("total").over(so_far).cast("double") / F.sum("priced").over(so_far)
    return runs.select(
        *key, F.sum("n").over(so_far).alias("option_count"), mean.alias("avg_price"),
        F.min("low").over(so_far).alias("min_price"), F.max("high").over(so_far).alias("max_price"),
        F.col("run").alias("since"), F.lead("run").over(so_far).alias("until"))


def latest_daily_price(prices: DataFrame) -> DataFrame:
    """Last observed price row of each reference on each UTC day (the documented daily summary).

    ``max_by`` over ``(ref_no, day)`` is a partial aggregate, so many snapshots of one listing on one day
    are reduced on the map side.
    """
    cols = ["scraped_at", "current_price", "original_price", "you_save_percent", "is_bargain"]
    last = (prices.withColumn("scrape_date", utc_date("scraped_at"))
            .groupBy("ref_no", "scrape_date")
            .agg(F.max_by(F.struct(*cols), F.col("scraped_at")).alias("r")))
    return last.select("ref_no", "scrape_date", *[F.col("r." + c).alias(c) for c in cols])
