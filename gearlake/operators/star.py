"""Star schema over silver: listing, price-history and shipping facts with product, vehicle, marketplace
and date dimensions. Dimension keys are hashes of their natural attributes, so facts get their keys
without a lookup join; facts carry a ``quarter`` column for partitioned storage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gearlake.functions.values import utc_date
from gearlake.operators.units import engine_cc, reg_year

KEY = ["ref_no", "scraped_at"]
PRODUCT = ["title", "product_name", "condition", "genuine_parts_no"]
VEHICLE = ["make", "model", "model_code", "reg_year_month", "engine_model", "engine_size", "fuel", "drive",
           "transmission"]


def hash_key(cols: list[str]) -> Column:
    """Stable 64-bit key of natural attributes (NULLs kept distinct from empty strings)."""
    return F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in cols])


def quarter_of(ts: Column) -> Column:
    return F.concat(F.year(ts).cast("string"), F.lit("Q"), F.quarter(ts).cast("string"))


def star_schema(snaps: DataFrame, silver: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Dimension and fact tables derived from silver (plus the listing location from the documents)."""
    parts, prices, shipping = silver["parts"], silver["prices"], silver["shipping_options"]
    images, reviews = silver["images"], silver["reviews"]
    loc = snaps.select(*KEY, F.col("doc.item_location").alias("item_location"),
                       F.col("doc.shipping.destination_country").alias("destination_country"))
    base = parts.join(loc, KEY, "left")
    dim_product = base.select(hash_key(PRODUCT).alias("product_key"), *PRODUCT).distinct()
    dim_vehicle = base.select(hash_key(VEHICLE).alias("vehicle_key"), *VEHICLE,
                              reg_year(F.col("reg_year_month")).alias("reg_year"),
                              engine_cc(F.col("engine_size")).alias("engine_cc")).distinct()
    dim_marketplace = base.select(hash_key(["item_location"]).alias("marketplace_key"), "item_location").distinct()
    bounds = parts.agg(F.min(utc_date("scraped_at")).alias("lo"), F.max(utc_date("scraped_at")).alias("hi"))
    dim_date = bounds.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("date")).select(
        F.date_format("date", "yyyyMMdd").cast("int").alias("date_key"), "date", F.year("date").alias("year"),
        F.quarter("date").alias("quarter"), F.month("date").alias("month"), F.dayofmonth("date").alias("day"),
        F.dayofweek("date").alias("day_of_week"), F.weekofyear("date").alias("iso_week"))
    img = images.groupBy(*KEY).agg(F.count(F.lit(1)).alias("image_count"))
    rev = reviews.groupBy(*KEY).agg(F.count(F.lit(1)).alias("review_count"))
    date_key = F.date_format(utc_date("scraped_at"), "yyyyMMdd").cast("int")
    fact_listing = (base.join(img, KEY, "left").join(rev, KEY, "left")
                    .select(*KEY, date_key.alias("date_key"), hash_key(PRODUCT).alias("product_key"),
                            hash_key(VEHICLE).alias("vehicle_key"), hash_key(["item_location"]).alias("marketplace_key"),
                            "people_viewing", F.coalesce("image_count", F.lit(0)).alias("image_count"),
                            F.coalesce("review_count", F.lit(0)).alias("review_count"),
                            quarter_of(F.col("scraped_at")).alias("quarter")))
    keys = fact_listing.select(*KEY, "date_key", "product_key", "vehicle_key", "marketplace_key", "quarter")
    fact_price = prices.join(keys, KEY).select(
        *KEY, "date_key", "product_key", "vehicle_key", "marketplace_key", "currency", "original_price",
        "current_price", "you_save_amount", "you_save_percent", "is_bargain", "quarter")
    fact_shipping = shipping.join(keys, KEY).join(loc.select(*KEY, "destination_country"), KEY, "left").select(
        *KEY, "pos", "date_key", "product_key", "marketplace_key", "destination_country", "destination_port",
        "freight_method", "price", "currency", "estimated_delivery", "quarter")
    return {"dim_product": dim_product, "dim_vehicle": dim_vehicle, "dim_marketplace": dim_marketplace,
            "dim_date": dim_date, "fact_listing": fact_listing, "fact_price_history": fact_price,
            "fact_shipping": fact_shipping}
