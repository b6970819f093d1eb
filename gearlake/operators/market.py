"""Market measures over time: how long listings stay on sale, and the price level per part type."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gearlake.functions.values import utc_date
from gearlake.operators.ordered import null_safe_join


def time_on_market(parts: DataFrame, stale_days: int = 30) -> DataFrame:
    """Kaplan-Meier median of the days that listings of a part type stay listed.

    A listing not seen for ``stale_days`` is gone; for the others the days so far are a lower bound, so they count
    among those at risk but never as gone. The estimate runs over counts per distinct number of days, so a part type
    with most of the listings costs no more than others. ``median_days`` is NULL if fewer than half are gone by then.
    """
    life = parts.groupBy("ref_no").agg(F.max_by("product_name", "scraped_at").alias("product_name"),
                                       utc_date(F.min("scraped_at")).alias("first_day"), utc_date(F.max("scraped_at")).alias("last_day"))
    today = parts.agg(utc_date(F.max("scraped_at")).alias("today"))
    counts = life.join(F.broadcast(today)).groupBy("product_name", F.datediff("last_day", "first_day").alias("days")) \
        .agg(F.count("*").alias("listings"), F.count_if(F.date_add("last_day", stale_days) <= F.col("today")).alias("gone"))
    longest_first = Window.partitionBy("product_name").orderBy(F.desc("days"))
    shortest_first = Window.partitionBy("product_name").orderBy("days")
    staying = F.product(1 - F.col("gone") / F.col("at_risk")).over(shortest_first)
    curve = counts.withColumn("at_risk", F.sum("listings").over(longest_first)).withColumn("staying", staying)
    return curve.groupBy("product_name").agg(
        F.sum("listings").alias("listings"), F.sum("gone").alias("gone"),
        F.min(F.when(F.col("staying") <= 0.5 + 1e-9, F.col("days"))).alias("median_days"))


def listing_price_index(listings: DataFrame) -> DataFrame:
    """Mean price per part type and week over the listings current in that week, and its change since the first week.

    ``listings`` has part snapshots with their prices. A listing stays current with its newest snapshot. So a snapshot
    that is the last of its week adds its price in that week and takes it away in the week of the next such snapshot;
    running sums of these changes give every week, without a row per listing and week.
    """
    week = utc_date(F.date_trunc("week", "scraped_at"))
    newest = F.max_by(F.struct("product_name", "current_price"), "scraped_at")
    by_week = Window.partitionBy("ref_no").orderBy("week_start")
    states = listings.groupBy("ref_no", week.alias("week_start")).agg(newest.alias("now")) \
        .withColumn("until", F.lead("week_start").over(by_week)).where("now.current_price is not null")
    change = lambda when, sign: F.struct(F.col(when).alias("week_start"), F.lit(sign).alias("n"), (sign * F.col("now.current_price")).alias("amount"))
    changes = states.select("now.product_name", F.explode(F.array(change("week_start", 1), change("until", -1))).alias("c")) \
        .where("c.week_start is not null").groupBy("product_name", "c.week_start").agg(F.sum("c.n").alias("n"), F.sum("c.amount").alias("amount"))
    per_type = Window.partitionBy("product_name").orderBy("week_start")
    last = listings.agg(F.date_add(F.max(week), 7).alias("end"))
    levels = changes.select("product_name", "week_start", F.sum("n").over(per_type).alias("listings"),
                            F.sum("amount").over(per_type).alias("amount"), F.lead("week_start").over(per_type).alias("until")) \
        .where("listings > 0").join(F.broadcast(last)) \
        .select("product_name", "listings", (F.col("amount").cast("double") / F.col("listings")).alias("mean_price"),
                F.explode(F.sequence("week_start", F.date_sub(F.coalesce("until", "end"), 7), F.expr("interval 7 days"))).alias("week_start"))
    first = levels.groupBy("product_name").agg(F.min_by("mean_price", "week_start").alias("first_price"))
    return null_safe_join(levels, first, ["product_name"]).select(
        "product_name", "week_start", "listings", "mean_price",
        (100 * F.col("mean_price") / F.nullif("first_price", F.lit(0.0))).alias("price_index"))
