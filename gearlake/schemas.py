"""Schemas of the listing document and of the warehouse tables, each declared once."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
MONEY = T.DecimalType(12, 2)

# The 13 specification keys silver reads, in the order of the parts columns they feed.
# 'Product Name' feeds both title and product_name; 'Mission Type' feeds transmission.
SPEC_COLUMNS = [
    ("title", "Product Name"),
    ("condition", "Condition"),
    ("make", "Make"),
    ("model", "Model"),
    ("product_name", "Product Name"),
    ("model_code", "Model Code"),
    ("reg_year_month", "Reg. Year/month"),
    ("mileage", "Mileage"),
    ("engine_model", "Engine Model"),
    ("engine_size", "Engine Size"),
    ("fuel", "Fuel"),
    ("drive", "Drive"),
    ("transmission", "Mission Type"),
    ("genuine_parts_no", "Genuine Parts No."),
]
MAPPED_SPEC_KEYS = sorted({key for _, key in SPEC_COLUMNS})


def _fields(names, dtype=S):
    return [T.StructField(n, dtype) for n in names]


# Text view of a listing document: every scalar is read as its JSON text, so that numbers keep their
# written digits and strings that should be numbers can be checked instead of silently becoming NULL.
PRICE_TEXT = T.StructType(_fields(["currency", "original_price", "discount_price", "current_price",
                                   "you_save_amount", "you_save_percent", "is_bargain_price"]))
OPTION_TEXT = T.StructType(_fields(["destination_port", "freight_method", "price", "currency", "etd", "eta",
                                    "estimated_delivery"]))
SIMILAR_TEXT = T.StructType(_fields(["ref_no", "url", "name", "image", "condition", "price", "original_price",
                                     "currency", "discount_label", "tag"]))
REVIEW_TEXT = T.StructType(_fields(["review_id", "rating", "reviewer_name", "reviewer_country", "date",
                                    "verified_buyer", "text"]))
REVIEWS_TEXT = T.StructType(_fields(["total_reviews_text", "total_reviews_count", "average_rating",
                                     "reviews_scraped"]) + [T.StructField("reviews", T.ArrayType(REVIEW_TEXT))])
DOCUMENT_TEXT = T.StructType([
    T.StructField("url", S),
    T.StructField("scraped_at", S),
    T.StructField("ref_no", S),
    T.StructField("item_location", S),
    T.StructField("price", PRICE_TEXT),
    T.StructField("people_viewing_now", S),
    T.StructField("specifications", T.MapType(S, S)),
    T.StructField("description", S),
    T.StructField("images", T.ArrayType(S)),
    T.StructField("shipping", T.StructType([T.StructField("destination_country", S),
                                            T.StructField("options", T.ArrayType(OPTION_TEXT))])),
    T.StructField("similar_items", T.ArrayType(SIMILAR_TEXT)),
    T.StructField("reviews", REVIEWS_TEXT),
])

# Typed listing document, as validated records are stored in bronze (amounts as JSON numbers).
D = T.DoubleType()
I = T.IntegerType()
B = T.BooleanType()
PRICE = T.StructType([T.StructField("currency", S), T.StructField("original_price", D),
                      T.StructField("discount_price", D), T.StructField("current_price", D),
                      T.StructField("you_save_amount", D), T.StructField("you_save_percent", I),
                      T.StructField("is_bargain_price", B)])
OPTION = T.StructType([T.StructField("destination_port", S), T.StructField("freight_method", S),
                       T.StructField("price", D), T.StructField("currency", S), T.StructField("etd", S),
                       T.StructField("eta", S), T.StructField("estimated_delivery", S)])
SIMILAR = T.StructType([T.StructField("ref_no", S), T.StructField("url", S), T.StructField("name", S),
                        T.StructField("image", S), T.StructField("condition", S), T.StructField("price", D),
                        T.StructField("original_price", D), T.StructField("currency", S),
                        T.StructField("discount_label", S), T.StructField("tag", S)])
REVIEW = T.StructType([T.StructField("review_id", S), T.StructField("rating", I),
                       T.StructField("reviewer_name", S), T.StructField("reviewer_country", S),
                       T.StructField("date", S), T.StructField("verified_buyer", B), T.StructField("text", S)])
REVIEWS = T.StructType([T.StructField("total_reviews_text", S), T.StructField("total_reviews_count", I),
                        T.StructField("average_rating", I), T.StructField("reviews_scraped", I),
                        T.StructField("reviews", T.ArrayType(REVIEW))])
SHIPPING = T.StructType([T.StructField("destination_country", S), T.StructField("options", T.ArrayType(OPTION))])
DOCUMENT = T.StructType([
    T.StructField("url", S), T.StructField("scraped_at", S), T.StructField("ref_no", S),
    T.StructField("item_location", S), T.StructField("price", PRICE), T.StructField("people_viewing_now", I),
    T.StructField("specifications", T.MapType(S, S)), T.StructField("description", S),
    T.StructField("images", T.ArrayType(S)), T.StructField("shipping", SHIPPING),
    T.StructField("similar_items", T.ArrayType(SIMILAR)), T.StructField("reviews", REVIEWS),
])

TS = T.TimestampType()
BRONZE = T.StructType([T.StructField("source_key", S, False), T.StructField("ref_no", S),
                       T.StructField("url", S, False), T.StructField("scraped_at", TS, False),
                       T.StructField("raw_json", S, False), T.StructField("ingested_at", TS)])

# Silver table keys: (ref_no, scraped_at) for the one-row-per-snapshot tables, plus pos for children.
SILVER_KEYS = {
    "parts": ["ref_no", "scraped_at"],
    "prices": ["ref_no", "scraped_at"],
    "shipping_options": ["ref_no", "scraped_at", "pos"],
    "similar_items": ["listing_ref_no", "scraped_at", "pos"],
    "images": ["ref_no", "scraped_at", "pos"],
    "reviews": ["ref_no", "scraped_at", "pos"],
}
SILVER_TABLES = list(SILVER_KEYS)
GOLD_TABLES = ["daily_price_summary", "shipping_cost_by_port", "parts_summary", "shipping_summary"]
