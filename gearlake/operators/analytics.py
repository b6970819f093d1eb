"""Market KPIs and reports over silver: prices, shipping, inventory, activity and reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gearlake.functions.values import utc_date
from gearlake.operators.catalog import newest_parts
from gearlake.operators.gold import exact_mean
from gearlake.operators.ordered import exact_median, null_safe_join, trailing_mean, with_previous

KEY = ["ref_no", "scraped_at"]


def latest_priced(parts: DataFrame, prices: DataFrame, part_columns: list[str]) -> DataFrame:
    """Newest snapshot of each reference (greatest ``scraped_at``) with its price row."""
    latest = newest_parts(parts, ["ref_no", "scraped_at", *[c for c in part_columns if c not in KEY]])
    return latest.join(prices, KEY, "left")


def approx_distinct_listings_daily(bronze: DataFrame, lg_k: int = 14) -> DataFrame:
    """Rows and approximate distinct references per UTC scrape day, from a mergeable HLL sketch per day.

    The sketch is exact-in-practice for small days (it keeps individual hashes until it fills up) and
    has about 0.8% relative error at ``lg_k = 14``; daily sketches can be stored and unioned for ranges.
    """
    return (bronze.where(F.col("ref_no").isNotNull())
            .groupBy(utc_date("scraped_at").alias("scrape_date"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("ref_no", lg_k)).alias("approx_listings")))


def approx_price_quantiles(parts: DataFrame, prices: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of latest current prices per make (``percentile_approx``, mergeable digests)."""
    latest = latest_priced(parts, prices, ["make"]).where(F.col("current_price").isNotNull())
    q = F.percentile_approx(F.col("current_price").cast("double"), [0.25, 0.5, 0.75], accuracy)
    return (latest.groupBy("make").agg(F.count(F.lit(1)).alias("listings"), q.alias("_q"))
            .select("make", "listings", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p75")))


def discount_histogram(prices: DataFrame) -> DataFrame:
    """Share of price snapshots per ten-point discount bucket (100+ in 100, negatives in 0, NULL apart)."""
    p = F.col("you_save_percent")
    bucket = (F.when(p.isNull(), F.lit(None)).when(p >= 100, F.lit(100)).when(p < 0, F.lit(0))
              .otherwise((F.floor(p / 10) * 10)).cast("int"))
    counts = prices.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("snapshots"))
    return counts.withColumn("share", F.col("snapshots") / F.sum("snapshots").over(Window.partitionBy()))


def price_volatility(prices: DataFrame) -> DataFrame:
    """Per reference with two or more priced snapshots: count, range, sample stddev and its ratio to the mean."""
    priced = prices.where(F.col("current_price").isNotNull())
    v = F.col("current_price").cast("double")
    agg = priced.groupBy("ref_no").agg(F.count(F.lit(1)).alias("priced_snapshots"),
                                       F.min("current_price").alias("min_price"),
                                       F.max("current_price").alias("max_price"),
                                       F.stddev_samp(v).alias("stddev_price"), exact_mean("current_price").alias("_m"))
    return (agg.where(F.col("priced_snapshots") >= 2)
            .select("ref_no", "priced_snapshots", "min_price", "max_price", "stddev_price",
                    F.when(F.col("_m") != 0, F.col("stddev_price") / F.col("_m")).alias("cv")))


def shipping_kpis(snaps: DataFrame) -> DataFrame:
    """Per destination country and port over all options: counts, priced mean and distinct listings."""
    opts = snaps.select("ref_no", F.col("doc.shipping.destination_country").alias("destination_country"),
                        F.explode(F.col("doc.shipping.options")).alias("o"))
    opts = opts.select("ref_no", "destination_country", F.col("o.destination_port").alias("destination_port"),
                       F.col("o.price").try_cast("decimal(12,2)").alias("price"))
    return opts.groupBy("destination_country", "destination_port").agg(
        F.count(F.lit(1)).alias("options"), F.count("price").alias("priced"), exact_mean("price").alias("mean_price"),
        F.count_distinct("ref_no").alias("listings"))


DELIVERY = r"^([0-9]+)(?:-([0-9]+))? (?i:days)$"


def delivery_days_weekly(shipping: DataFrame) -> DataFrame:
    """Mean promised delivery days (min and max of 'A-B days') per ISO week and destination port."""
    t = F.trim(F.col("estimated_delivery"))
    a = F.regexp_extract(t, DELIVERY, 1)
    b = F.regexp_extract(t, DELIVERY, 2)
    rows = (shipping.where(t.rlike(DELIVERY))
            .select(F.to_date(F.date_trunc("week", F.col("scraped_at"))).alias("week_start"), "destination_port",
                    a.cast("double").alias("_min"), F.when(b != "", b).otherwise(a).cast("double").alias("_max")))
    return rows.groupBy("week_start", "destination_port").agg(
        F.count(F.lit(1)).alias("options"), F.avg("_min").alias("mean_min_days"), F.avg("_max").alias("mean_max_days"))


def inventory_top(parts: DataFrame, k: int = 10) -> DataFrame:
    """Top-k (dense rank, ties kept) makes, models and product names by number of current listings."""
    latest = newest_parts(parts, ["ref_no", "scraped_at", "make", "model", "product_name"])
    dims = latest.select(F.explode(F.array(
        *[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in ("make", "model", "product_name")]
    )).alias("d")).select("d.*").where(F.col("value").isNotNull())
    counts = dims.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("listings"))
    # Dense ranks depend only on the distinct count levels, far fewer than the distinct values.
    w = Window.partitionBy("dimension").orderBy(F.col("listings").desc())
    levels = (counts.select("dimension", "listings").distinct()
              .withColumn("rank", F.dense_rank().over(w).cast("int")).where(F.col("rank") <= k))
    return counts.join(levels, ["dimension", "listings"]).select("dimension", "value", "listings", "rank")


def product_drilldown(parts: DataFrame, prices: DataFrame) -> DataFrame:
    """Rollup of current listings by make, model, condition with subtotals and a grand total."""
    latest = latest_priced(parts, prices, ["make", "model", "condition"])
    agg = latest.rollup("make", "model", "condition").agg(
        F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("listings"), F.count("current_price").alias("priced"),
        exact_mean("current_price").alias("mean_price"))
    return agg.select("make", "model", "condition", F.bit_count("_gid").cast("int").alias("level"),
                      "listings", "priced", "mean_price")


def price_trends(prices: DataFrame, days: int = 7) -> DataFrame:
    """Per price snapshot: previous snapshot's price, the change, and the trailing 7-day mean price."""
    base = prices.select("ref_no", "scraped_at", "current_price")
    with_prev = with_previous(base, "ref_no", ["scraped_at"], ["current_price"])
    with_prev = with_prev.withColumnRenamed("prev_current_price", "prev_price")
    trended = trailing_mean(with_prev, "ref_no", "scraped_at", "current_price", "moving_mean_7d", days)
    return trended.select("ref_no", "scraped_at", "current_price", "prev_price",
                          (F.col("current_price") - F.col("prev_price")).cast("decimal(12,2)").alias("change"),
                          "moving_mean_7d")


def listing_lifecycle(prices: DataFrame) -> DataFrame:
    """Per reference: first and last seen, snapshots, price changes between non-NULL prices, price range."""
    span = prices.groupBy("ref_no").agg(
        F.min("scraped_at").alias("first_seen"), F.max("scraped_at").alias("last_seen"),
        F.count(F.lit(1)).alias("snapshots"), F.min("current_price").alias("min_price"),
        F.max("current_price").alias("max_price"))
    priced = prices.where(F.col("current_price").isNotNull()).select("ref_no", "scraped_at", "current_price")
    changes = (with_previous(priced, "ref_no", ["scraped_at"], ["current_price"])
               .groupBy("ref_no")
               .agg(F.sum(F.when(F.col("prev_current_price").isNotNull()
                                 & (F.col("prev_current_price") != F.col("current_price")), 1).otherwise(0))
                    .alias("price_changes")))
    return (span.join(changes, "ref_no", "left")
            .select("ref_no", "first_seen", "last_seen", "snapshots",
                    F.coalesce("price_changes", F.lit(0)).cast("long").alias("price_changes"), "min_price", "max_price"))


def location_stats(snaps: DataFrame, prices: DataFrame) -> DataFrame:
    """Per item location over current listings: listings, mean price and mean seller rating."""
    latest = snaps.groupBy("ref_no").agg(F.max_by(F.struct(
        F.col("scraped_at"), F.col("doc.item_location").alias("item_location"),
        F.col("doc.reviews.average_rating").alias("average_rating")), F.col("scraped_at")).alias("s"))
    latest = latest.select("ref_no", "s.*").join(prices, KEY, "left")
    return latest.groupBy("item_location").agg(
        F.count(F.lit(1)).alias("listings"), exact_mean("current_price").alias("mean_price"),
        F.avg(F.regexp_extract(F.col("average_rating"), r"^(-?[0-9]+)(\.0*)?$", 1).try_cast("double"))
        .alias("mean_rating"))


def _dates_between(df: DataFrame, date_col: str, out: str) -> DataFrame:
    bounds = df.agg(F.min(date_col).alias("_lo"), F.max(date_col).alias("_hi"))
    return bounds.where(F.col("_lo").isNotNull()).select(F.explode(F.sequence("_lo", "_hi")).alias(out))


def marketplace_kpis(parts: DataFrame, stale_days: int = 30) -> DataFrame:
    """Daily activity: snapshots, listings seen, new, removed (unseen for ``stale_days``) and mean age."""
    d = parts.select("ref_no", utc_date("scraped_at").alias("d"))
    life = d.groupBy("ref_no").agg(F.min("d").alias("first_d"), F.max("d").alias("last_d"))
    seen = d.groupBy("ref_no", "d").agg(F.count(F.lit(1)).alias("_n"))
    daily = (seen.join(life, "ref_no")
             .groupBy("d").agg(F.sum("_n").alias("snapshots"), F.count(F.lit(1)).alias("listings_seen"),
                               F.avg(F.datediff("d", "first_d").cast("double")).alias("mean_age_days")))
    new = life.groupBy(F.col("first_d").alias("d")).agg(F.count(F.lit(1)).alias("new_listings"))
    removed = life.groupBy(F.date_add("last_d", stale_days).alias("d")).agg(F.count(F.lit(1)).alias("removed_listings"))
    days = _dates_between(d, "d", "d")
    out = days.join(daily, "d", "left").join(new, "d", "left").join(removed, "d", "left")
    return out.select(F.col("d").alias("kpi_date"), F.coalesce("snapshots", F.lit(0)).cast("long").alias("snapshots"),
                      F.coalesce("listings_seen", F.lit(0)).cast("long").alias("listings_seen"),
                      F.coalesce("new_listings", F.lit(0)).cast("long").alias("new_listings"),
                      F.coalesce("removed_listings", F.lit(0)).cast("long").alias("removed_listings"),
                      "mean_age_days")


def pricing_kpis(parts: DataFrame, prices: DataFrame) -> DataFrame:
    """Per make over current priced listings: count, mean, exact median, sample stddev, bargain share."""
    latest = latest_priced(parts, prices, ["make"]).where(F.col("current_price").isNotNull())
    v = F.col("current_price").cast("double")
    stats = latest.groupBy("make").agg(
        F.count(F.lit(1)).alias("listings"), exact_mean("current_price").alias("mean_price"),
        F.stddev_samp(v).alias("stddev_price"),
        F.avg(F.when(F.col("is_bargain"), 1.0).otherwise(0.0)).alias("bargain_share"))
    med = exact_median(latest, ["make"], "current_price", "median_price")
    return null_safe_join(stats, med, ["make"], "left").select(
        "make", "listings", "mean_price", "median_price", "stddev_price", "bargain_share")


def price_anomalies(parts: DataFrame, prices: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Current listings far from their (make, condition) median by robust z-score, or with inconsistent savings."""
    groups = ["make", "condition"]
    latest = latest_priced(parts, prices, groups).where(F.col("current_price").isNotNull())
    med = exact_median(latest, groups, "current_price", "group_median")
    with_m = null_safe_join(latest, med, groups, "left")
    dev = with_m.withColumn("_dev", F.abs(F.col("current_price").cast("double") - F.col("group_median")))
    mad = exact_median(dev, groups, "_dev", "_mad")
    scored = null_safe_join(dev, mad, groups, "left").withColumn(
        "robust_z", F.when(F.col("_mad") != 0, F.lit(0.6745) * (F.col("current_price").cast("double")
                                                               - F.col("group_median")) / F.col("_mad")))
    outliers = scored.where(F.abs(F.col("robust_z")) > threshold).withColumn("reason", F.lit("price_outlier"))
    inconsistent = scored.where(F.col("original_price").isNotNull() & F.col("current_price").isNotNull()
                                & F.col("you_save_amount").isNotNull()
                                & ((F.col("original_price") - F.col("current_price")) != F.col("you_save_amount"))) \
        .withColumn("reason", F.lit("inconsistent_discount"))
    cols = ["ref_no", "scraped_at", "reason", "current_price", "group_median", "robust_z"]
    return outliers.select(*cols).unionByName(inconsistent.select(*cols))


def periodic_report(parts: DataFrame, prices: DataFrame, period: str = "week") -> DataFrame:
    """KPIs per day, ISO week or month: snapshots, listings, new listings, mean price, bargain share."""
    if period not in ("day", "week", "month"):
        raise ValueError("period must be day, week or month")
    rows = parts.select(*KEY).join(prices, KEY, "left").withColumn(
        "period_start", F.to_date(F.date_trunc(period, F.col("scraped_at"))))
    first = rows.groupBy("ref_no").agg(F.min("scraped_at").alias("_first"))
    new = (first.groupBy(F.to_date(F.date_trunc(period, F.col("_first"))).alias("period_start"))
           .agg(F.count(F.lit(1)).alias("new_listings")))
    stats = rows.groupBy("period_start").agg(
        F.count(F.lit(1)).alias("snapshots"), F.count_distinct("ref_no").alias("listings"),
        exact_mean("current_price").alias("mean_price"),
        F.avg(F.when(F.col("is_bargain"), 1.0).otherwise(0.0)).alias("bargain_share"))
    return stats.join(new, "period_start", "left").select(
        "period_start", "snapshots", "listings", F.coalesce("new_listings", F.lit(0)).cast("long").alias("new_listings"),
        "mean_price", "bargain_share")


def review_stats_by_country(reviews: DataFrame) -> DataFrame:
    """Distinct reviews per reviewer country (a review repeated across snapshots counts once)."""
    fields = ["reviewer_country", "rating", "verified_buyer"]
    ided = (reviews.where(F.col("review_id").isNotNull()).groupBy("ref_no", "review_id")
            .agg(F.min(F.struct("scraped_at", "pos", *fields)).alias("r")).select("r.*"))
    unided = reviews.where(F.col("review_id").isNull()).select("scraped_at", "pos", *fields)
    allr = ided.unionByName(unided)
    return allr.groupBy("reviewer_country").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg(F.col("rating").cast("double")).alias("mean_rating"),
        F.avg(F.when(F.col("verified_buyer"), 1.0).otherwise(0.0)).alias("verified_share"))


def cheapest_shipping(shipping: DataFrame) -> DataFrame:
    """Per reference's newest snapshot with shipping rows and per port: cheapest priced option."""
    newest = shipping.groupBy("ref_no").agg(F.max("scraped_at").alias("scraped_at"))
    rows = (shipping.join(newest, KEY, "left_semi")
            .where(F.col("price").isNotNull() & F.col("destination_port").isNotNull()))
    return rows.groupBy("ref_no", "destination_port").agg(
        F.first("scraped_at").alias("scraped_at"),
        F.min(F.struct("price", "pos", "freight_method")).alias("_best"),
        F.count(F.lit(1)).alias("options")).select(
        "ref_no", "destination_port", "scraped_at", F.col("_best.price").alias("min_price"),
        F.col("_best.freight_method").alias("freight_method"), "options")


def spec_key_inventory(snaps: DataFrame, mapped_keys: list[str]) -> DataFrame:
    """Open set of specification keys: snapshots having each, NULL values, distinct values, mapped flag."""
    kv = snaps.select(F.explode(F.col("doc.specifications")).alias("spec_key", "v"))
    return kv.groupBy("spec_key").agg(
        F.count(F.lit(1)).alias("snapshots"), F.count(F.when(F.col("v").isNull(), 1)).alias("null_values"),
        F.count_distinct("v").alias("distinct_values")).withColumn(
        "mapped", F.col("spec_key").isin(*mapped_keys))


def late_arrivals(bronze: DataFrame, threshold_hours: float = 24) -> DataFrame:
    """Per UTC landing day: rows, rows landed more than ``threshold_hours`` after the scrape, max and mean lag."""
    lag_h = (F.unix_micros("ingested_at") - F.unix_micros("scraped_at")).cast("double") / F.lit(3.6e9)
    rows = bronze.where(F.col("ingested_at").isNotNull()).select(utc_date("ingested_at").alias("ingest_date"),
                                                                  lag_h.alias("_lag"))
    return rows.groupBy("ingest_date").agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("_lag") > threshold_hours, 1)).alias("late_rows"),
        F.max("_lag").alias("max_lag_hours"), F.avg("_lag").alias("mean_lag_hours"))


def forecast_volume(parts: DataFrame, horizon: int = 7) -> DataFrame:
    """Linear-trend forecast of daily snapshots per make over zero-filled days, ``horizon`` days ahead.

    The least-squares fit needs only sums, and zero days add nothing to them, so the zero-filled series is
    never materialised: with ``T`` days, sum(t), sum(t^2) follow in closed form; sum(c) and sum(t*c)
    come from the snapshots themselves.
    """
    d = parts.select("make", utc_date("scraped_at").alias("d"))
    d0 = d.select(F.min("d")).scalar()
    d1 = d.select(F.max("d")).scalar()
    sums = (d.withColumn("t", F.datediff("d", d0).cast("double"))
            .groupBy("make").agg(F.count(F.lit(1)).cast("double").alias("sc"), F.sum("t").alias("stc"))
            .withColumn("d0", d0).withColumn("d1", d1))
    n = (F.datediff("d1", "d0") + 1).cast("double")
    st = n * (n - 1) / 2
    stt = (n - 1) * n * (2 * n - 1) / 6
    den = n * stt - st * st
    b = F.when(den != 0, (n * F.col("stc") - st * F.col("sc")) / den).otherwise(F.lit(0.0))
    fit = sums.select("make", "d0", "d1", n.alias("n"), b.alias("b"), "sc")
    fit = fit.withColumn("a", (F.col("sc") - F.col("b") * (F.col("n") * (F.col("n") - 1) / 2)) / F.col("n"))
    steps = fit.select("make", "d0", "d1", "a", "b", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    return steps.select("make", F.date_add("d1", F.col("h")).alias("forecast_date"),
                        (F.col("a") + F.col("b") * (F.datediff("d1", "d0") + F.col("h")).cast("double"))
                        .alias("predicted_count"))
