"""The six typed silver tables, each a projection or positional explode of parsed snapshots.

All take the output of :func:`gearlake.operators.snapshots.snapshots` (columns ``ref_no``, ``scraped_at``
and the text document ``doc``), so one parse feeds all six when the caller persists it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gearlake.functions.text import nullif_dash
from gearlake.functions.values import money, to_int
from gearlake.schemas import SPEC_COLUMNS


def _spec(key: str):
    return F.try_element_at(F.col("doc.specifications"), F.lit(key))


def _lineage(snaps: DataFrame, lineage: bool) -> list[str]:
    return [c for c in ("source_key", "run") if lineage and c in snaps.columns]


def _part_columns() -> list[Column]:
    spec_cols = [(_spec(key) if name == "title" else nullif_dash(_spec(key))).alias(name)
                 for name, key in SPEC_COLUMNS]
    return [F.col("doc.url").alias("url"), *spec_cols, F.col("doc.description").alias("description"),
            to_int(F.col("doc.people_viewing_now")).alias("people_viewing")]


def _price_columns() -> list[Column]:
    p = "doc.price."
    return [F.col(p + "currency").alias("currency"),
            money(F.col(p + "original_price")).alias("original_price"),
            money(F.col(p + "current_price")).alias("current_price"),
            money(F.col(p + "you_save_amount")).alias("you_save_amount"),
            to_int(F.col(p + "you_save_percent")).alias("you_save_percent"),
            F.col(p + "is_bargain_price").try_cast("boolean").alias("is_bargain")]


def silver_parts(snaps: DataFrame, lineage: bool = False) -> DataFrame:
    """Part description per snapshot: 13 specification keys into 14 columns, plus URL, description, viewers.

    A missing key, a NULL value or ``-`` is NULL, except in ``title``, which keeps ``-``. Text is kept as
    stored. Other specification keys are ignored.
    """
    return snaps.select("ref_no", "scraped_at", *_part_columns(), *_lineage(snaps, lineage))


def silver_prices(snaps: DataFrame, lineage: bool = False) -> DataFrame:
    """One price row per snapshot, even when all amounts are NULL; ``discount_price`` is not kept."""
    return snaps.select("ref_no", "scraped_at", *_price_columns(), *_lineage(snaps, lineage))


def priced_parts(snaps: DataFrame) -> DataFrame:
    """Each part snapshot with its price, read from the same document instead of joining the two tables."""
    return snaps.select("ref_no", "scraped_at", *_part_columns(), *_price_columns())


def _explode(snaps: DataFrame, path: str, parent: str = "ref_no", lineage: bool = False) -> DataFrame:
    return snaps.select(F.col("ref_no").alias(parent), "scraped_at", *_lineage(snaps, lineage),
                        F.posexplode(F.col(path)).alias("pos", "e"))


def silver_shipping(snaps: DataFrame, lineage: bool = False) -> DataFrame:
    """One row per shipping option; two options for the same port both stay."""
    return _explode(snaps, "doc.shipping.options", lineage=lineage).select(
        "ref_no", "scraped_at", "pos", F.col("e.destination_port").alias("destination_port"),
        F.col("e.freight_method").alias("freight_method"), money(F.col("e.price")).alias("price"),
        F.col("e.currency").alias("currency"), F.col("e.etd").alias("etd"), F.col("e.eta").alias("eta"),
        F.col("e.estimated_delivery").alias("estimated_delivery"), *_lineage(snaps, lineage))


def silver_similar(snaps: DataFrame, lineage: bool = False) -> DataFrame:
    """One edge per similar item: ``listing_ref_no`` -> ``similar_ref_no`` (which may be NULL or itself)."""
    return _explode(snaps, "doc.similar_items", parent="listing_ref_no", lineage=lineage).select(
        "listing_ref_no", "scraped_at", "pos", F.col("e.ref_no").alias("similar_ref_no"),
        F.col("e.name").alias("name"), F.col("e.url").alias("url"), F.col("e.image").alias("image"),
        F.col("e.condition").alias("condition"), money(F.col("e.price")).alias("price"),
        money(F.col("e.original_price")).alias("original_price"), F.col("e.currency").alias("currency"),
        F.col("e.discount_label").alias("discount_label"), F.col("e.tag").alias("tag"), *_lineage(snaps, lineage))


def silver_images(snaps: DataFrame, lineage: bool = False) -> DataFrame:
    """One row per image URL, ``pos`` being its position on the page."""
    return _explode(snaps, "doc.images", lineage=lineage).select("ref_no", "scraped_at", "pos", F.col("e").alias("image_url"),
                                                                             *_lineage(snaps, lineage))


def silver_reviews(snaps: DataFrame, lineage: bool = False) -> DataFrame:
    """One row per review shown on a snapshot; a NULL reviews block gives no rows (not the outer form)."""
    return _explode(snaps, "doc.reviews.reviews", lineage=lineage).select(
        "ref_no", "scraped_at", "pos", F.col("e.review_id").alias("review_id"),
        to_int(F.col("e.rating")).alias("rating"), F.col("e.reviewer_name").alias("reviewer_name"),
        F.col("e.reviewer_country").alias("reviewer_country"), F.col("e.date").alias("date"),
        F.col("e.verified_buyer").try_cast("boolean").alias("verified_buyer"),
        F.col("e.text").alias("review_text"), *_lineage(snaps, lineage))


SILVER_BUILDERS = {
    "parts": silver_parts,
    "prices": silver_prices,
    "shipping_options": silver_shipping,
    "similar_items": silver_similar,
    "images": silver_images,
    "reviews": silver_reviews,
}


def silver_tables(snaps: DataFrame, lineage: bool = False) -> dict[str, DataFrame]:
    """All six silver tables from one set of parsed snapshots (``lineage`` keeps each row's source_key, and run if known)."""
    return {name: build(snaps, lineage) for name, build in SILVER_BUILDERS.items()}


def bronze_quarantine(bronze: DataFrame) -> DataFrame:
    """Bronze rows that give no silver part row, with the reason.

    ``null_ref_no`` when the reference is NULL; ``shadowed`` when another row with the same
    ``(ref_no, scraped_at)`` has a lower ``source_key``. The minimum key per snapshot is a partial
    aggregate (map-side combined), then joined back on the snapshot key.
    """
    b = bronze.select("source_key", "ref_no", "url", "scraped_at")
    nulls = b.where(F.col("ref_no").isNull()).withColumn("reason", F.lit("null_ref_no"))
    keyed = b.where(F.col("ref_no").isNotNull())
    first = keyed.groupBy("ref_no", "scraped_at").agg(F.min("source_key").alias("_min_key"))
    shadowed = (keyed.join(first, ["ref_no", "scraped_at"])
                .where(F.col("source_key") != F.col("_min_key"))
                .select("source_key", "ref_no", "url", "scraped_at")
                .withColumn("reason", F.lit("shadowed")))
    return nulls.unionByName(shadowed)


def known_references(bronze: DataFrame) -> DataFrame:
    """Distinct non-NULL, non-empty references of bronze with first/last scrape and row count."""
    return (bronze.where(F.col("ref_no").isNotNull() & (F.col("ref_no") != ""))
            .groupBy("ref_no")
            .agg(F.min("scraped_at").alias("first_scraped_at"), F.max("scraped_at").alias("last_scraped_at"),
                 F.count(F.lit(1)).alias("row_count")))
