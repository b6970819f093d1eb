"""Job entry points: each takes a session and the folder holding the input tables and returns a DataFrame.

Inputs are the Parquet tables ``listings_raw`` (bronze), ``listing_batches``, ``detail_pages``,
``search_pages``, ``vehicle_generations`` and ``fx_rates``. Silver is derived from bronze on the fly where
a job only reads it; jobs that write (loading, transforming, refreshing, streaming) keep their tables in a
fresh folder below the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gearlake.operators import (analytics, catalog, discovery, enrich, extract, gold, graph, market, ml, quality,
                                retrain, search, silver, star, units, validate, vectors)
from gearlake.operators.snapshots import snapshots
from gearlake.plans import pipeline, sql
from gearlake.plans.warehouse import Warehouse, new_id
from gearlake.schemas import BRONZE, MAPPED_SPEC_KEYS
from gearlake.session import checkpoint_root, scratch_dir, use_utc
from gearlake.sources import files
from gearlake.sources.tables import read_bronze, read_table, table_path


def bronze_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    use_utc(spark)
    return read_bronze(spark, sf_dir)


def silver_of(spark: SparkSession, sf_dir: str) -> dict[str, DataFrame]:
    """The six silver tables as derived from the bronze table of ``sf_dir`` (lazy, not stored)."""
    return silver.silver_tables(snapshots(bronze_of(spark, sf_dir)))


def table_of(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, sf_dir, name)


# Silver -------------------------------------------------------------------------------------------

def silver_parts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return silver.silver_parts(snapshots(bronze_of(spark, sf_dir)))


def silver_prices(spark: SparkSession, sf_dir: str) -> DataFrame:
    return silver.silver_prices(snapshots(bronze_of(spark, sf_dir)))


def silver_shipping(spark: SparkSession, sf_dir: str) -> DataFrame:
    return silver.silver_shipping(snapshots(bronze_of(spark, sf_dir)))


def silver_similar(spark: SparkSession, sf_dir: str) -> DataFrame:
    return silver.silver_similar(snapshots(bronze_of(spark, sf_dir)))


def silver_images(spark: SparkSession, sf_dir: str) -> DataFrame:
    return silver.silver_images(snapshots(bronze_of(spark, sf_dir)))


def silver_reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    return silver.silver_reviews(snapshots(bronze_of(spark, sf_dir)))


def bronze_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    return silver.bronze_quarantine(bronze_of(spark, sf_dir))


def known_references(spark: SparkSession, sf_dir: str) -> DataFrame:
    return silver.known_references(bronze_of(spark, sf_dir))


# Gold ---------------------------------------------------------------------------------------------

def daily_price_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    return gold.daily_price_summary(silver_prices(spark, sf_dir))


def shipping_cost_by_port(spark: SparkSession, sf_dir: str) -> DataFrame:
    return gold.shipping_cost_by_port(silver_shipping(spark, sf_dir))


def parts_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    s = silver_of(spark, sf_dir)
    return gold.parts_summary(s["parts"], s["images"], s["reviews"])


def shipping_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    return gold.shipping_summary(silver_shipping(spark, sf_dir))


def latest_daily_price(spark: SparkSession, sf_dir: str) -> DataFrame:
    return gold.latest_daily_price(silver_prices(spark, sf_dir))


# Catalog ------------------------------------------------------------------------------------------

def latest_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    s = silver_of(spark, sf_dir)
    return catalog.latest_snapshot(s["parts"], s["prices"])


def search_listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """First page (20 rows) of the default search: newest snapshots first."""
    s = silver_of(spark, sf_dir)
    return catalog.search_listings(s["parts"], s["prices"], s["images"])


def search_envelope(spark: SparkSession, sf_dir: str) -> DataFrame:
    s = silver_of(spark, sf_dir)
    return catalog.search_envelope(s["parts"], s["prices"])


def listing_detail(spark: SparkSession, sf_dir: str) -> DataFrame:
    s = silver_of(spark, sf_dir)
    return catalog.listing_detail(s["parts"], s["prices"], s["images"], s["shipping_options"],
                                  s["similar_items"], s["reviews"])


# Analytics ----------------------------------------------------------------------------------------


def approx_distinct_listings_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    return analytics.approx_distinct_listings_daily(bronze_of(spark, sf_dir))


def approx_price_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    s = silver_of(spark, sf_dir)
    return analytics.approx_price_quantiles(s["parts"], s["prices"])


def discount_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    return analytics.discount_histogram(silver_prices(spark, sf_dir))


def price_volatility(spark: SparkSession, sf_dir: str) -> DataFrame:
    return analytics.price_volatility(silver_prices(spark, sf_dir))


def shipping_kpis(spark: SparkSession, sf_dir: str) -> DataFrame:
    return analytics.shipping_kpis(snapshots(bronze_of(spark, sf_dir)))


def delivery_days_weekly(spark: SparkSession, sf_dir: str) -> DataFrame:
    return analytics.delivery_days_weekly(silver_shipping(spark, sf_dir))


def inventory_top(spark: SparkSession, sf_dir: str) -> DataFrame:
    return analytics.inventory_top(silver_parts(spark, sf_dir))


def product_drilldown(spark: SparkSession, sf_dir: str) -> DataFrame:
    s = silver_of(spark, sf_dir)
    return analytics.product_drilldown(s["parts"], s["prices"])


def price_trends(spark: SparkSession, sf_dir: str) -> DataFrame:
    return analytics.price_trends(silver_prices(spark, sf_dir))


def listing_lifecycle(spark: SparkSession, sf_dir: str) -> DataFrame:
    return analytics.listing_lifecycle(silver_prices(spark, sf_dir))


def location_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    snaps = snapshots(bronze_of(spark, sf_dir))
    return analytics.location_stats(snaps, silver.silver_prices(snaps))


def marketplace_kpis(spark: SparkSession, sf_dir: str) -> DataFrame:
    return analytics.marketplace_kpis(silver_parts(spark, sf_dir))


def pricing_kpis(spark: SparkSession, sf_dir: str) -> DataFrame:
    s = silver_of(spark, sf_dir)
    return analytics.pricing_kpis(s["parts"], s["prices"])


def price_anomalies(spark: SparkSession, sf_dir: str) -> DataFrame:
    s = silver_of(spark, sf_dir)
    return analytics.price_anomalies(s["parts"], s["prices"])


def periodic_report(spark: SparkSession, sf_dir: str, period: str = "week") -> DataFrame:
    """Weekly KPI report, written as CSV with a header to a fresh folder and read back."""
    s = silver_of(spark, sf_dir)
    report = analytics.periodic_report(s["parts"], s["prices"], period)
    out = scratch_dir(spark, "periodic-report")
    report.coalesce(1).write.option("header", True).csv(out)
    return spark.read.schema(report.schema).option("header", True).csv(out)


def time_on_market(spark: SparkSession, sf_dir: str) -> DataFrame:
    return market.time_on_market(silver_parts(spark, sf_dir))


def listing_price_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    return market.listing_price_index(silver.priced_parts(snapshots(bronze_of(spark, sf_dir))))


def review_stats_by_country(spark: SparkSession, sf_dir: str) -> DataFrame:
    return analytics.review_stats_by_country(silver_reviews(spark, sf_dir))


def cheapest_shipping(spark: SparkSession, sf_dir: str) -> DataFrame:
    return analytics.cheapest_shipping(silver_shipping(spark, sf_dir))


def spec_key_inventory(spark: SparkSession, sf_dir: str) -> DataFrame:
    return analytics.spec_key_inventory(snapshots(bronze_of(spark, sf_dir)), MAPPED_SPEC_KEYS)


def late_arrivals(spark: SparkSession, sf_dir: str) -> DataFrame:
    return analytics.late_arrivals(bronze_of(spark, sf_dir))


def forecast_volume(spark: SparkSession, sf_dir: str) -> DataFrame:
    return analytics.forecast_volume(silver_parts(spark, sf_dir))


def normalize_units(spark: SparkSession, sf_dir: str) -> DataFrame:
    return units.normalize_units(silver_parts(spark, sf_dir))


def enrich_generations(spark: SparkSession, sf_dir: str) -> DataFrame:
    s = silver_of(spark, sf_dir)
    return enrich.enrich_generations(s["parts"], s["prices"], table_of(spark, sf_dir, "vehicle_generations"))


def fx_normalized_prices(spark: SparkSession, sf_dir: str) -> DataFrame:
    return enrich.fx_normalized_prices(silver_prices(spark, sf_dir), table_of(spark, sf_dir, "fx_rates"))


def listing_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    s = silver_of(spark, sf_dir)
    return enrich.listing_features(s["parts"], s["prices"], s["shipping_options"], s["images"], s["reviews"])


def dedup_snapshots(spark: SparkSession, sf_dir: str) -> DataFrame:
    return enrich.dedup_snapshots(snapshots(bronze_of(spark, sf_dir)))


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rule results per snapshot. The snapshots are written apart by whether they are accepted, with their failures."""
    checked = quality.quality_rules(silver.priced_parts(snapshots(bronze_of(spark, sf_dir))))
    out = scratch_dir(spark, "quality")
    checked.write.partitionBy("accepted").parquet(out)
    return spark.read.schema(checked.schema).parquet(out).select("ref_no", "scraped_at", "failures", "accepted")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    s = silver_of(spark, sf_dir)
    return quality.quality_scores(s["parts"], s["prices"])


# Validation, bronze, silver and gold loading ------------------------------------------------------


def warehouse_of(spark: SparkSession, sf_dir: str, label: str) -> Warehouse:
    """A fresh warehouse below the shared checkpoint folder whose bronze starts as ``listings_raw``."""
    use_utc(spark)
    return Warehouse(spark, scratch_dir(spark, label), base_bronze=table_path(sf_dir, "listings_raw"))


def validate_listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    return validate.validate_listings(table_of(spark, sf_dir, "listing_batches"))


def batch_delivery_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    return validate.batch_delivery_report(table_of(spark, sf_dir, "listing_batches"), bronze_of(spark, sf_dir))


def load_bronze(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Land the listing batches on bronze; returns the rows appended by this load."""
    wh = warehouse_of(spark, sf_dir, "load-bronze")
    pipeline.load_bronze(wh, table_of(spark, sf_dir, "listing_batches"))
    landed = pipeline.newly_landed(wh, set())
    return landed if landed is not None else spark.createDataFrame([], BRONZE)


def transform_silver(spark: SparkSession, sf_dir: str) -> DataFrame:
    wh = warehouse_of(spark, sf_dir, "transform-silver")
    return pipeline.metrics_frame(spark, pipeline.transform_silver(wh))


def refresh_gold(spark: SparkSession, sf_dir: str) -> DataFrame:
    wh = warehouse_of(spark, sf_dir, "refresh-gold")
    pipeline.transform_silver(wh)
    counts = pipeline.refresh_gold(wh)
    return spark.createDataFrame(list(counts.items()), "table_name string, row_count bigint")


def replay_bronze(spark: SparkSession, sf_dir: str) -> DataFrame:
    wh = warehouse_of(spark, sf_dir, "replay-bronze")
    return pipeline.metrics_frame(spark, pipeline.replay_bronze(wh))


# Page extraction and discovery --------------------------------------------------------------------

def _located(spark: SparkSession, sf_dir: str) -> DataFrame:
    return extract.located_detail_pages(table_of(spark, sf_dir, "detail_pages"))


def extract_detail_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Typed listing fields per fetched page; documents go to JSON lines and failed pages to rejects."""
    pages = table_of(spark, sf_dir, "detail_pages")
    checkpoint_root(spark)
    # Pages are parsed once; the documents, rejects and the returned fields all read the stored result.
    located = extract.located_detail_pages(pages).checkpoint()
    out = scratch_dir(spark, "extract")
    files.write_listing_json(extract.listing_documents(located), out + "/listings")
    extract.page_rejects(pages, located).write.parquet(out + "/rejects")
    return extract.listing_prices(located)


def extract_page_specs(spark: SparkSession, sf_dir: str) -> DataFrame:
    return extract.page_specs(_located(spark, sf_dir))


def extract_page_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    return extract.page_text(_located(spark, sf_dir))


def extract_page_images(spark: SparkSession, sf_dir: str) -> DataFrame:
    return extract.page_images(_located(spark, sf_dir))


def extract_page_shipping(spark: SparkSession, sf_dir: str) -> DataFrame:
    return extract.page_shipping(_located(spark, sf_dir))


def extract_page_similar(spark: SparkSession, sf_dir: str) -> DataFrame:
    return extract.page_similar(_located(spark, sf_dir))


def extract_page_reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    return extract.page_reviews(_located(spark, sf_dir))


def fetch_health_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    return discovery.fetch_health_daily(table_of(spark, sf_dir, "detail_pages"))


def crawl_frontier(spark: SparkSession, sf_dir: str, max_pages: int = 1) -> DataFrame:
    walk, _ = discovery.frontier(table_of(spark, sf_dir, "search_pages"), bronze_of(spark, sf_dir), max_pages)
    return walk


def discover_new_listings(spark: SparkSession, sf_dir: str, max_pages: int = 1) -> DataFrame:
    """New links to fetch, written as a JSON URL queue and read back with its fixed schema."""
    _, links = discovery.frontier(table_of(spark, sf_dir, "search_pages"), bronze_of(spark, sf_dir), max_pages)
    queue = scratch_dir(spark, "url-queue")
    files.write_url_queue(links, queue)
    return files.read_url_queue(spark, queue)


# Full ingest runs ---------------------------------------------------------------------------------

def _page_documents(wh: Warehouse, pages: DataFrame) -> DataFrame:
    """Listing documents extracted from fetched pages; failed pages are kept in the warehouse's rejects.

    Pages are parsed once: rejects, specifications and documents all read the stored result.
    """
    name = f"located_pages/{new_id()}"
    wh.append("staging", name, extract.located_detail_pages(pages))
    located = wh.read("staging", name)
    wh.append_new("quarantine", "page_rejects", extract.page_rejects(pages, located), ["url", "fetched_at", "reason"])
    return extract.listing_documents(located)


def run_elt(spark: SparkSession, sf_dir: str) -> DataFrame:
    wh = warehouse_of(spark, sf_dir, "run-elt")
    records = _page_documents(wh, table_of(spark, sf_dir, "detail_pages")).select("record")
    return pipeline.metrics_frame(spark, pipeline.recorded(wh, lambda: pipeline.run_elt(wh, records)))


def run_etl(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Batch-first run, starting from silver as derived from the initial bronze."""
    wh = warehouse_of(spark, sf_dir, "run-etl")
    pipeline.transform_silver(wh)
    records = _page_documents(wh, table_of(spark, sf_dir, "detail_pages")).select("record")
    return pipeline.metrics_frame(spark, pipeline.recorded(wh, lambda: pipeline.run_etl(wh, records)))


def ingest_run_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily incremental runs over the fetched pages of each UTC day; returns the audit table.

    Pages are extracted once for all days (the extraction of a page does not depend on the warehouse). The first
    day's run completes silver; the later ones are done together, with their rows told apart.
    """
    wh = warehouse_of(spark, sf_dir, "run-audit")
    pages = table_of(spark, sf_dir, "detail_pages")
    records = _page_documents(wh, pages).select(F.to_date("scraped_at").alias("run_date"), "record")
    days = [r["day"] for r in pages.select(F.to_date("fetched_at").alias("day")).distinct().orderBy("day").collect()
            if r["day"]]
    pipeline.audit_days(wh, days, records)
    return wh.read("audit", "ingest_runs")


# Graph, search and models -------------------------------------------------------------------------

DEFAULT_QUERY = "alternator toyota"


def similar_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    return graph.connected_components(graph.similar_edges(silver_similar(spark, sf_dir)))


def similar_pagerank(spark: SparkSession, sf_dir: str) -> DataFrame:
    return graph.pagerank(graph.similar_edges(silver_similar(spark, sf_dir)))


def text_search(spark: SparkSession, sf_dir: str, query: str = DEFAULT_QUERY, k: int = 10) -> DataFrame:
    return search.text_search(silver_parts(spark, sf_dir), query, k)


def recommend_similar(spark: SparkSession, sf_dir: str, k: int = 5) -> DataFrame:
    return search.recommend_similar(silver_parts(spark, sf_dir), k)


def predict_price(spark: SparkSession, sf_dir: str) -> DataFrame:
    s = silver_of(spark, sf_dir)
    feats = ml.price_features(s["parts"], s["prices"], s["images"], s["reviews"],
                              table_of(spark, sf_dir, "vehicle_generations"))
    return ml.predict_price(feats)


def monitor_price_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    return retrain.monitor_price_model(silver.priced_parts(snapshots(bronze_of(spark, sf_dir))))


def semantic_search(spark: SparkSession, sf_dir: str, query: list[float] | None = None, k: int = 10) -> DataFrame:
    """The items nearest to a query vector; without one, to the first item."""
    return vectors.semantic_search(table_of(spark, sf_dir, "embeddings"), query, k)


def feature_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    s = silver_of(spark, sf_dir)
    return ml.feature_drift(s["parts"], s["prices"], s["images"])


# Warehouse modelling and SQL ----------------------------------------------------------------------

def star_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the star schema (facts partitioned by quarter); returns each table's row count."""
    bronze = bronze_of(spark, sf_dir)
    snaps = snapshots(bronze)
    tables = star.star_schema(snaps, silver.silver_tables(snaps))
    out = scratch_dir(spark, "star")
    counts = []
    for name, df in tables.items():
        writer = df.write.partitionBy("quarter") if "quarter" in df.columns else df.write
        writer.parquet(f"{out}/{name}")
        counts.append((name, spark.read.parquet(f"{out}/{name}").count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def warehouse_sql(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Example parameterised query over the layers: current listings and mean price per make since a date."""
    wh = warehouse_of(spark, sf_dir, "warehouse-sql")
    pipeline.transform_silver(wh)
    pipeline.refresh_gold(wh)
    query = ("SELECT p.make, count(*) AS snapshots, count(DISTINCT p.ref_no) AS listings, "
             "avg(CAST(r.current_price AS DOUBLE)) AS mean_price "
             "FROM silver_parts p LEFT JOIN silver_prices r USING (ref_no, scraped_at) "
             "WHERE p.scraped_at >= :since GROUP BY p.make")
    return sql.warehouse_sql(wh, query, {"since": dt.datetime(2026, 1, 1)})


def warehouse_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tables of a warehouse derived from the bronze table, with their row counts."""
    wh = warehouse_of(spark, sf_dir, "warehouse-tables")
    pipeline.transform_silver(wh)
    pipeline.refresh_gold(wh)
    return sql.table_counts(wh)
