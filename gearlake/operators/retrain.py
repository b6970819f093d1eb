"""A price model that is retrained month by month and watched for getting worse.

The model is linear in one-hot attributes on the log scale, with least squares. All it needs from its training data are
sums: how often two attributes occur together, and the log prices they come with. Sums of months add up. So each month
is read once, and every month's model is solved from the sums of the months before it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gearlake.operators.ordered import exact_median
from gearlake.session import scratch_dir

WIDTH = 512  # attributes are hashed to so many numbers, which bounds the sums of a month
SCALE = 10 ** 6  # log prices and weights are whole multiples of 1 / SCALE, so that sums don't depend on their order
SHRINK = 1.0  # counts that pull each weight towards zero, so that rare attributes say little


def first_prices(listings: DataFrame) -> DataFrame:
    """``ref_no, month, price, attributes`` at each listing's earliest snapshot with a price."""
    columns = ["scraped_at", "current_price", "product_name", "make", "model", "condition"]
    first = listings.where("current_price is not null").groupBy("ref_no") \
        .agg(F.min_by(F.struct(*columns), "scraped_at").alias("e")).select("ref_no", "e.*")
    part_type = F.expr("trim(substring_index(product_name, concat(' ', make), 1))")
    named = {"part": part_type, "condition": F.col("condition"), "make": F.col("make"), "model": F.concat_ws("|", "make", "model")}
    hashed = [1 + F.pmod(F.xxhash64(F.lit(name), value), F.lit(WIDTH - 1)).cast("int") for name, value in named.items()]
    return first.select("ref_no", F.trunc("scraped_at", "month").alias("month"), F.col("current_price").alias("price"),
                        F.array_distinct(F.array(F.lit(0), *hashed)).alias("attributes"))


def _monthly_sums(entries: DataFrame) -> DataFrame:
    """Per month: pairs of attributes with their number of entries, and attributes (other = -1) with their log prices."""
    log_price = F.round(F.log1p(F.greatest("price", F.lit(0)).cast("double")) * SCALE).cast("long")
    single = entries.select("month", log_price.alias("y"), "attributes", F.explode("attributes").alias("attribute"))
    pairs = single.select("month", "attribute", F.explode("attributes").alias("other"), F.lit(1).cast("long").alias("n"))
    return pairs.unionByName(single.select("month", "attribute", F.lit(-1).alias("other"), F.col("y").alias("n"))) \
        .groupBy("month", "attribute", "other").agg(F.sum("n").alias("n"))


def monthly_models(entries: DataFrame, months: list) -> list[tuple]:
    """``(month, attribute, weight)`` for every month but the first, trained on the months before it.

    What reaches the driver are the sums of a month, at most ``WIDTH`` squared whatever the number of listings.
    """
    sums = _monthly_sums(entries).toArrow()
    together, prices, models = np.zeros((WIDTH, WIDTH)), np.zeros(WIDTH), []
    of_month, a, b, n = (sums[c].to_numpy() for c in ("month", "attribute", "other", "n"))
    for month, following in zip(months, months[1:]):
        now = of_month == np.datetime64(month)
        pair = now & (b >= 0)
        together[a[pair], b[pair]] += n[pair]
        prices[a[now & (b < 0)]] += n[now & (b < 0)]
        pull = np.full(WIDTH, SHRINK)
        pull[0] = 1e-9  # not on the mean
        weights = np.linalg.solve(together + np.diag(pull), prices)
        models += [(following, int(i), int(round(weights[i]))) for i in np.flatnonzero(np.diag(together))]
    return models


def monitor_price_model(listings: DataFrame, threshold: float = 1.2) -> DataFrame:
    """``month, train_rows, test_rows, model_error, baseline_error, alert`` per month with new listings but the first.

    The model of a month has seen the first prices of all listings from earlier months and is held against those that
    appear in it. Errors are mean absolute differences; the baseline always says the median of the training prices.
    ``alert`` tells that the error exceeds ``threshold`` times that of the row before. Models (weights times a million
    per attribute) and metrics are written to a new folder of the scratch space, from which the result is read.
    """
    spark, out = listings.sparkSession, scratch_dir(listings.sparkSession, "price-models")
    first_prices(listings).write.parquet(out + "/entries")
    entries = spark.read.parquet(out + "/entries")
    sizes = entries.groupBy("month").agg(F.count("*").alias("test_rows"))
    months = [r["month"] for r in sizes.select("month").orderBy("month").collect()]
    spark.createDataFrame(monthly_models(entries, months), "month date, attribute int, weight long").write.parquet(out + "/models")
    models = spark.read.parquet(out + "/models")

    counts = entries.groupBy("month", "price").agg(F.count("*").alias("n"))
    later = F.broadcast(sizes.select(F.col("month").alias("until")))
    seen = counts.join(later, F.col("month") < F.col("until")).groupBy("until", "price").agg(F.sum("n").alias("n"))
    medians = exact_median(seen, ["until"], "price", "median_price", weight="n").withColumnRenamed("until", "month")

    guess = F.expm1(F.coalesce(F.sum("weight"), F.lit(0)) / SCALE).cast("decimal(14,2)")
    guesses = entries.select("month", "ref_no", "price", F.explode("attributes").alias("attribute")) \
        .join(models, ["month", "attribute"], "left").groupBy("month", "ref_no", "price").agg(guess.alias("guess"))
    off = lambda value: (F.sum(F.abs(F.col("price") - value)).cast("double") / F.count("*"))
    errors = guesses.join(medians, "month").groupBy("month").agg(
        off(F.col("guess")).alias("model_error"), off(F.col("median_price").cast("decimal(14,3)")).alias("baseline_error"))
    in_order = Window.orderBy("month")  # one row per month
    metrics = sizes.withColumn("train_rows", F.coalesce(F.sum("test_rows").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))) \
        .join(errors, "month") \
        .withColumn("alert", F.coalesce(F.col("model_error") > threshold * F.lag("model_error").over(in_order), F.lit(False)))
    metrics.select("month", "train_rows", "test_rows", "model_error", "baseline_error", "alert").write.parquet(out + "/metrics")
    return spark.read.parquet(out + "/metrics")
