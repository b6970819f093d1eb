"""Enrichment of silver with reference data and derived features."""

from __future__ import annotations


from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gearlake.functions.values import utc_date
from gearlake.operators.ordered import carry_forward, with_previous
from gearlake.operators.units import engine_cc, mileage_km, reg_year

KEY = ["ref_no", "scraped_at"]


def discount_columns(df: DataFrame) -> DataFrame:
    """``discount_amount = original - current`` and ``discount_ratio = amount / original`` (NULL for 0)."""
    amount = (F.col("original_price") - F.col("current_price")).cast("decimal(12,2)")
    ratio = F.when(F.col("original_price") != 0, amount.cast("double") / F.col("original_price").cast("double"))
    return df.withColumn("discount_amount", amount).withColumn("discount_ratio", ratio)


def _norm(c) -> F.Column:
    return F.lower(F.trim(F.col(c) if isinstance(c, str) else c))


def match_generations(parts: DataFrame, generations: DataFrame) -> DataFrame:
    """Vehicle generation of each (make, model, registration year), as a small lookup table.

    The range join runs over the distinct ``(make, model, year)`` triples of the parts, not over every
    snapshot; where several generations match, the greatest ``year_from`` wins, then the lowest id.
    """
    triples = (parts.select(_norm("make").alias("_mk"), _norm("model").alias("_md"),
                            reg_year(F.col("reg_year_month")).alias("reg_year"))
               .where(F.col("reg_year").isNotNull() & F.col("_mk").isNotNull() & F.col("_md").isNotNull())
               .distinct())
    gens = generations.select(_norm("make").alias("_mk"), _norm("model").alias("_md"), "generation_id",
                              "generation", "year_from", "year_to")
    matched = (triples.join(gens, ["_mk", "_md"])
               .where((F.col("year_from") <= F.col("reg_year"))
                      & (F.col("year_to").isNull() | (F.col("reg_year") <= F.col("year_to")))))
    return matched.groupBy("_mk", "_md", "reg_year").agg(
        F.max(F.struct("year_from", (-F.col("generation_id")).alias("_neg_id"), "generation_id", "generation"))
        .alias("_g")).select("_mk", "_md", "reg_year", F.col("_g.generation_id").alias("generation_id"),
                             F.col("_g.generation").alias("generation"))


def enrich_generations(parts: DataFrame, prices: DataFrame, generations: DataFrame) -> DataFrame:
    """Each part snapshot with its discount amount and ratio and its matched vehicle generation."""
    lookup = match_generations(parts, generations)
    base = (parts.select(*KEY, _norm("make").alias("_mk"), _norm("model").alias("_md"),
                         reg_year(F.col("reg_year_month")).alias("reg_year"))
            .join(prices.select(*KEY, "original_price", "current_price"), KEY, "left"))
    out = discount_columns(base.join(lookup, ["_mk", "_md", "reg_year"], "left"))
    return out.select(*KEY, "reg_year", "generation_id", "generation", "discount_amount", "discount_ratio")


def fx_normalized_prices(prices: DataFrame, rates: DataFrame) -> DataFrame:
    """Current price in US dollars at the latest rate of its currency on or before the UTC scrape date.

    An as-of join: the distinct ``(currency, day)`` pairs of the prices are merged with the rate rows in
    one window per currency (bounded by the number of days), then joined back on ``(currency, day)``.
    """
    p = prices.withColumn("_d", utc_date("scraped_at"))
    pairs = p.where(F.col("currency").isNotNull()).select("currency", "_d").distinct()
    fx = (rates.groupBy("currency", F.col("rate_date").alias("_d"))
          .agg(F.first("usd_per_unit").alias("usd_per_unit"))
          .select("currency", "_d", F.struct(F.col("_d").alias("rate_date"), "usd_per_unit").alias("_rate"),
                  F.lit(0).alias("_kind")))
    asks = pairs.select("currency", "_d", F.lit(None).cast(fx.schema["_rate"].dataType).alias("_rate"),
                        F.lit(1).alias("_kind"))
    w = (Window.partitionBy("currency").orderBy("_d", "_kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    resolved = (fx.unionByName(asks).withColumn("_asof", F.last("_rate", ignorenulls=True).over(w))
                .where(F.col("_kind") == 1).select("currency", "_d", "_asof"))
    out = p.join(resolved, ["currency", "_d"], "left")
    return out.select(*KEY, "currency", "current_price", F.col("_asof.rate_date").alias("rate_date"),
                      F.col("_asof.usd_per_unit").alias("usd_per_unit"),
                      (F.col("current_price").cast("double") * F.col("_asof.usd_per_unit")).alias("current_price_usd"))


def listing_features(parts: DataFrame, prices: DataFrame, shipping: DataFrame, images: DataFrame,
                     reviews: DataFrame) -> DataFrame:
    """Model features per part snapshot: age, mileage, engine size, discount, shipping ratio, media, viewers."""
    first = parts.groupBy("ref_no").agg(F.min("scraped_at").alias("_first"))
    ship = shipping.groupBy(*KEY).agg(F.min("price").alias("_min_ship"))
    img = images.groupBy(*KEY).agg(F.count(F.lit(1)).alias("image_count"))
    rev = reviews.groupBy(*KEY).agg(F.count(F.lit(1)).alias("review_count"))
    base = (parts.select(*KEY, "mileage", "engine_size", "people_viewing")
            .join(prices.select(*KEY, "original_price", "current_price"), KEY, "left")
            .join(first, "ref_no").join(ship, KEY, "left").join(img, KEY, "left").join(rev, KEY, "left"))
    base = discount_columns(base)
    age = (F.unix_micros("scraped_at") - F.unix_micros("_first")).cast("double") / F.lit(86400e6)
    ratio = F.when(F.col("current_price") != 0, F.col("_min_ship").cast("double") / F.col("current_price").cast("double"))
    return base.select(*KEY, age.alias("age_days"), mileage_km(F.col("mileage")).alias("mileage_km"),
                       engine_cc(F.col("engine_size")).alias("engine_cc"), "discount_ratio",
                       ratio.alias("shipping_ratio"),
                       F.coalesce("image_count", F.lit(0)).cast("long").alias("image_count"),
                       F.coalesce("review_count", F.lit(0)).cast("long").alias("review_count"), "people_viewing")


def content_hash(snaps: DataFrame) -> F.Column:
    """Hash of a snapshot's document without url and scraped_at, compared as JSON values.

    Object key order does not matter (specification entries are sorted), list order does, numbers are
    compared by value (amounts as doubles, counts as integers), text exactly.
    """
    d = "doc."

    def num(c):
        return F.col(c).try_cast("double") if isinstance(c, str) else c.try_cast("double")

    def whole(c):
        return F.regexp_extract(c, r"^(-?[0-9]+)(\.0*)?$", 1).try_cast("long")

    price = F.struct(*[(num(d + "price." + f) if f not in ("currency", "you_save_percent", "is_bargain_price")
                        else (whole(F.col(d + "price." + f)) if f == "you_save_percent" else F.col(d + "price." + f)))
                       .alias(f) for f in ("currency", "original_price", "discount_price", "current_price",
                                           "you_save_amount", "you_save_percent", "is_bargain_price")])
    options = F.transform(F.col(d + "shipping.options"), lambda o: F.struct(
        o["destination_port"], o["freight_method"], o["price"].try_cast("double").alias("price"), o["currency"],
        o["etd"], o["eta"], o["estimated_delivery"]))
    similar = F.transform(F.col(d + "similar_items"), lambda s: F.struct(
        s["ref_no"], s["url"], s["name"], s["image"], s["condition"], s["price"].try_cast("double").alias("price"),
        s["original_price"].try_cast("double").alias("original_price"), s["currency"], s["discount_label"], s["tag"]))
    reviews = F.when(F.col(d + "reviews").isNotNull(), F.struct(
        F.col(d + "reviews.total_reviews_text"), whole(F.col(d + "reviews.total_reviews_count")).alias("c"),
        whole(F.col(d + "reviews.average_rating")).alias("a"), whole(F.col(d + "reviews.reviews_scraped")).alias("s"),
        F.transform(F.col(d + "reviews.reviews"), lambda r: F.struct(
            r["review_id"], whole(r["rating"]).alias("rating"), r["reviewer_name"], r["reviewer_country"], r["date"],
            r["verified_buyer"], r["text"])).alias("r")))
    canonical = F.struct(
        F.col(d + "ref_no"), F.col(d + "item_location"), price.alias("price"),
        whole(F.col(d + "people_viewing_now")).alias("v"),
        F.array_sort(F.map_entries(F.col(d + "specifications"))).alias("specs"), F.col(d + "description"),
        F.col(d + "images"), F.col(d + "shipping.destination_country"), options.alias("options"),
        similar.alias("similar"), reviews.alias("reviews"))
    return F.sha2(F.to_json(canonical, {"ignoreNullFields": "false"}), 256)


def dedup_snapshots(snaps: DataFrame) -> DataFrame:
    """Snapshots whose content changed since the previous snapshot of the listing, with run lengths."""
    hashed = snaps.select("ref_no", "scraped_at", "source_key", content_hash(snaps).alias("_h"))
    with_prev = with_previous(hashed, "ref_no", ["scraped_at"], ["_h"])
    flagged = with_prev.withColumn("_kept", F.col("prev__h").isNull() | (F.col("prev__h") != F.col("_h")))
    marked = flagged.withColumn("_start", F.when(F.col("_kept"), F.col("scraped_at")))
    runs = (carry_forward(marked, "ref_no", ["scraped_at"], "_start", "_run")
            .groupBy("ref_no", F.col("_run").alias("scraped_at")).agg(F.count(F.lit(1)).alias("run_length")))
    kept = flagged.where(F.col("_kept")).select("ref_no", "scraped_at", "source_key")
    return kept.join(runs, KEY, "left")


