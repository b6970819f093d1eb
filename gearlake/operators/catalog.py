"""Catalog queries: search with filters, sort and paging; newest snapshot; nested listing detail.

The search grain is the snapshot ``(ref_no, scraped_at)``, not the listing. Detail shows the newest
snapshot of a reference with the children of all its snapshots.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PRICE_FIELDS = ["currency", "original_price", "current_price", "you_save_amount", "you_save_percent", "is_bargain"]
SUMMARY_COLUMNS = ["ref_no", "scraped_at", "title", "make", "model", "condition", "product_name", "model_code",
                   "reg_year_month", "mileage", "engine_model", "engine_size", "fuel", "drive"]
SORTS = ("price_asc", "price_desc", "views", "newest", "oldest")
MAX_LIMIT = 100


def catalog_base(parts: DataFrame, prices: DataFrame) -> DataFrame:
    """Every part snapshot with its price, if any."""
    return parts.join(prices, ["ref_no", "scraped_at"], "left")


def like_pattern(value: str) -> str:
    """Substring pattern for ``ILIKE`` in which ``%`` and ``_`` of the value stay wildcards.

    A backslash escapes the next character as in the catalog's SQL: ``\\%``, ``\\_`` and ``\\\\`` stay
    escapes, a backslash before any other character is dropped, and a trailing one is literal.
    """
    out, i = [], 0
    while i < len(value):
        ch = value[i]
        if ch == "\\":
            if i + 1 < len(value):
                nxt = value[i + 1]
                out.append("\\" + nxt if nxt in "%_\\" else nxt)
                i += 2
                continue
            out.append("\\\\")
        else:
            out.append(ch)
        i += 1
    return "%" + "".join(out) + "%"


def like_patterns(values: Column) -> Column:
    """:func:`like_pattern` for a column of values."""
    pairs = r"(?<!\\)((?:\\\\)*)\\"  # a backslash that no other one escapes
    dropped = F.regexp_replace(values, pairs + r"([^%_\\])", "$1$2")
    return F.concat(F.lit("%"), F.regexp_replace(dropped, pairs + r"$", r"$1\\\\"), F.lit("%"))


def catalog_filter(df: DataFrame, make: str | None = None, model: str | None = None,
                   condition: str | None = None, category: str | None = None, subcategory: str | None = None,
                   min_price: float | None = None, max_price: float | None = None) -> DataFrame:
    """Case-insensitive substring filters (ANDed; empty values ignored) and inclusive price bounds.

    Category and subcategory both search ``title``. Any price bound, even 0, drops NULL prices.
    """
    for column, value in (("make", make), ("model", model), ("condition", condition), ("title", category),
                          ("title", subcategory)):
        if value:
            df = df.where(F.col(column).ilike(like_pattern(value)))
    for bound, op in ((min_price, "ge"), (max_price, "le")):
        if bound is not None:
            if bound < 0:
                raise ValueError("price bounds must be at least 0")
            c = F.col("current_price")
            df = df.where(c >= F.lit(bound) if op == "ge" else c <= F.lit(bound))
    return df


def sort_columns(sort: str = "newest") -> list[Column]:
    """Order of a search: the named sort (NULLS LAST), then ``ref_no`` and ``scraped_at`` as tie-breaks."""
    if sort == "price_asc":
        head = [F.col("current_price").asc_nulls_last()]
    elif sort == "price_desc":
        head = [F.col("current_price").desc_nulls_last()]
    elif sort == "views":
        head = [F.col("people_viewing").desc_nulls_last()]
    elif sort == "oldest":
        head = [F.col("scraped_at").asc()]
    else:
        head = [F.col("scraped_at").desc()]
    return head + [F.col("ref_no").asc(), F.col("scraped_at").asc()]


def check_paging(page: int = 1, limit: int = 20) -> tuple[int, int]:
    page, limit = int(page), int(limit)
    if page < 1:
        raise ValueError("page must be at least 1")
    if not 1 <= limit <= MAX_LIMIT:
        raise ValueError(f"limit must be within 1..{MAX_LIMIT}")
    return page, limit


def price_view(prefix: str = "") -> Column:
    """Price struct for responses: NULL when current price is NULL; amounts as doubles; defaults filled."""
    def c(name: str) -> Column:
        return F.col(prefix + name)

    return F.when(c("current_price").isNotNull(), F.struct(
        F.coalesce(F.nullif(c("currency"), F.lit("")), F.lit("$")).alias("currency"),
        c("original_price").cast("double").alias("original_price"),
        c("current_price").cast("double").alias("current_price"),
        c("you_save_amount").cast("double").alias("you_save_amount"),
        c("you_save_percent").alias("you_save_percent"),
        F.coalesce(c("is_bargain"), F.lit(False)).alias("is_bargain_price")))


def primary_images(images: DataFrame) -> DataFrame:
    """Cover image of each snapshot: the image with the lowest position of the same snapshot."""
    return images.groupBy("ref_no", "scraped_at").agg(F.min_by("image_url", "pos").alias("image"))


def search_listings(parts: DataFrame, prices: DataFrame, images: DataFrame, sort: str = "newest", page: int = 1,
                    limit: int = 20, **filters) -> DataFrame:
    """One page of search summaries with rank, cover image and price struct.

    The ordered offset/limit is a single top-k node (``TakeOrderedAndProject``); cover images are looked up
    only for the rows of the page, so the images table is semi-joined against at most ``limit`` keys.
    """
    page, limit = check_paging(page, limit)
    offset = (page - 1) * limit
    order = sort_columns(sort)
    matches = catalog_filter(catalog_base(parts, prices), **filters)
    top = matches.select(*SUMMARY_COLUMNS, "people_viewing", *PRICE_FIELDS).orderBy(*order).offset(offset).limit(limit)
    covers = primary_images(images.join(F.broadcast(top.select("ref_no", "scraped_at")), ["ref_no", "scraped_at"],
                                        "left_semi"))
    ranked = (top.join(covers, ["ref_no", "scraped_at"], "left")
              .withColumn("rank", (F.row_number().over(Window.orderBy(*order)) + F.lit(offset)).cast("long")))
    return ranked.select("rank", *SUMMARY_COLUMNS, "image", "people_viewing", price_view().alias("price"))


def search_envelope(parts: DataFrame, prices: DataFrame, sort: str = "newest", page: int = 1, limit: int = 20,
                    **filters) -> DataFrame:
    """Total matching snapshots before paging and the page count ``ceil(total / limit)``.

    It takes the same parameters as :func:`search_listings`; the order (``sort``) does not change the count.
    """
    page, limit = check_paging(page, limit)
    matches = catalog_filter(catalog_base(parts, prices), **filters)
    total = F.count(F.lit(1))
    return matches.agg(total.alias("total")).select(
        "total", F.lit(page).cast("int").alias("page"), F.lit(limit).cast("int").alias("limit"),
        ((F.col("total") + F.lit(limit - 1)) / F.lit(limit)).cast("long").alias("pages"))


def _requested(df: DataFrame, refs: DataFrame | None, column: str = "ref_no") -> DataFrame:
    if refs is None:
        return df
    wanted = refs.select(F.col(refs.columns[0]).alias(column)).distinct()
    return df.join(wanted, column, "left_semi")


def newest_parts(parts: DataFrame, columns: list[str]) -> DataFrame:
    """Newest snapshot per reference; ``max_by`` is combined map-side, so a hot reference stays cheap."""
    rest = [c for c in columns if c not in ("ref_no",)]
    latest = parts.groupBy("ref_no").agg(F.max_by(F.struct(*rest), F.col("scraped_at")).alias("s"))
    return latest.select("ref_no", *[F.col("s." + c).alias(c) for c in rest])


LATEST_COLUMNS = ["ref_no", "scraped_at", "url", "title", "make", "model", "condition", "description",
                  "people_viewing"]


def latest_snapshot(parts: DataFrame, prices: DataFrame, refs: DataFrame | None = None) -> DataFrame:
    """Newest part snapshot of each requested reference with its price; unknown references give no row."""
    latest = newest_parts(_requested(parts, refs), LATEST_COLUMNS)
    return latest.join(_requested(prices, refs), ["ref_no", "scraped_at"], "left").select(
        *LATEST_COLUMNS, "currency", "current_price", "original_price", "you_save_amount", "you_save_percent",
        "is_bargain")


DETAIL_PART_COLUMNS = ["ref_no", "scraped_at", "url", "title", "make", "model", "condition", "product_name",
                       "model_code", "reg_year_month", "mileage", "engine_model", "engine_size", "fuel", "drive",
                       "transmission", "genuine_parts_no", "description", "people_viewing"]


def _priced_order(price: str) -> list[Column]:
    return [F.col(price).isNull().alias("_null_price"), F.col(price).alias("_price"), F.col("scraped_at"),
            F.col("pos")]


def listing_detail(parts: DataFrame, prices: DataFrame, images: DataFrame, shipping: DataFrame,
                   similar: DataFrame, reviews: DataFrame, refs: DataFrame | None = None) -> DataFrame:
    """Nested detail per requested reference: newest snapshot and price, plus children of all snapshots.

    Images follow ``(scraped_at, pos)``, the first being the cover; shipping options and similar items go
    cheapest first with NULL prices last; reviews go by the date text descending, NULLs last. Each child
    array is a grouped ``collect_list`` (partially aggregated) joined on ``ref_no``.
    """
    latest = newest_parts(_requested(parts, refs), DETAIL_PART_COLUMNS)
    base = latest.join(_requested(prices, refs), ["ref_no", "scraped_at"], "left")

    imgs = (_requested(images, refs).groupBy("ref_no")
            .agg(F.array_sort(F.collect_list(F.struct("scraped_at", "pos", "image_url"))).alias("_i"))
            .select("ref_no", F.transform("_i", lambda e: e["image_url"]).alias("images")))

    ship_fields = ["destination_port", "freight_method", "price", "currency", "etd", "eta", "estimated_delivery"]
    ship = (_requested(shipping, refs).groupBy("ref_no")
            .agg(F.array_sort(F.collect_list(F.struct(*_priced_order("price"), *[F.col(c).alias("f_" + c)
                                                                               for c in ship_fields]))).alias("_s"))
            .select("ref_no", F.transform("_s", lambda e: F.struct(
                e["f_destination_port"].alias("destination_port"), e["f_freight_method"].alias("freight_method"),
                e["f_price"].cast("double").alias("price"),
                F.coalesce(e["f_currency"], F.lit("$")).alias("currency"), e["f_etd"].alias("etd"),
                e["f_eta"].alias("eta"), e["f_estimated_delivery"].alias("estimated_delivery"))).alias("shipping_options")))

    sim_fields = ["similar_ref_no", "url", "name", "image", "condition", "price", "original_price", "currency",
                  "discount_label", "tag"]
    sim = (_requested(similar.withColumnRenamed("listing_ref_no", "ref_no"), refs).groupBy("ref_no")
           .agg(F.array_sort(F.collect_list(F.struct(*_priced_order("price"), *[F.col(c).alias("f_" + c)
                                                                              for c in sim_fields]))).alias("_m"))
           .select("ref_no", F.transform("_m", lambda e: F.struct(
               e["f_similar_ref_no"].alias("ref_no"), e["f_url"].alias("url"), e["f_name"].alias("name"),
               e["f_image"].alias("image"), e["f_condition"].alias("condition"),
               e["f_price"].cast("double").alias("price"), e["f_original_price"].cast("double").alias("original_price"),
               F.coalesce(e["f_currency"], F.lit("$")).alias("currency"),
               e["f_discount_label"].alias("discount_label"), e["f_tag"].alias("tag"))).alias("similar_items")))

    rev_fields = ["review_id", "rating", "reviewer_name", "reviewer_country", "date", "verified_buyer", "review_text"]
    rev = (_requested(reviews, refs).groupBy("ref_no")
           .agg(F.collect_list(F.struct("scraped_at", "pos", *rev_fields)).alias("_r"))
           .select("ref_no", F.expr(
               "array_sort(_r, (l, r) -> CASE "
               "WHEN l.date IS NULL AND r.date IS NULL THEN 0 WHEN l.date IS NULL THEN 1 WHEN r.date IS NULL THEN -1 "
               "WHEN l.date > r.date THEN -1 WHEN l.date < r.date THEN 1 "
               "WHEN l.scraped_at < r.scraped_at THEN -1 WHEN l.scraped_at > r.scraped_at THEN 1 "
               "WHEN l.pos < r.pos THEN -1 WHEN l.pos > r.pos THEN 1 ELSE 0 END)").alias("_r"))
           .select("ref_no", F.transform("_r", lambda e: F.struct(
               e["review_id"].alias("review_id"), e["rating"].alias("rating"),
               e["reviewer_name"].alias("reviewer_name"), e["reviewer_country"].alias("reviewer_country"),
               e["date"].alias("date"), F.coalesce(e["verified_buyer"], F.lit(False)).alias("verified_buyer"),
               e["review_text"].alias("text"))).alias("reviews")))

    out = base.join(imgs, "ref_no", "left").join(ship, "ref_no", "left").join(sim, "ref_no", "left") \
        .join(rev, "ref_no", "left")

    def empty_if_null(name: str, like: DataFrame) -> Column:
        return F.coalesce(F.col(name), F.array().cast(like.schema[name].dataType)).alias(name)

    return out.select(
        *DETAIL_PART_COLUMNS, price_view().alias("price"), F.get(F.col("images"), 0).alias("cover_image"),
        empty_if_null("images", imgs), empty_if_null("shipping_options", ship),
        empty_if_null("similar_items", sim), empty_if_null("reviews", rev))
