"""Incremental discovery over fetched result pages: links, new links, and the per-crawl walk.

The walk of a crawl reads result pages 1, 2, ... up to ``max_pages`` and stops at a page that is missing,
failed (NULL HTML) or empty (no listing rows), or after a page that yields no new link. It is computed
declaratively: a status per ``(crawl, page)`` for the first ``max_pages`` page numbers, then the first
stopping page per crawl as a partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearlake.functions.text import ref_from_url
from gearlake.operators.extract import _arrow_pass, _spread
from gearlake.operators.locate import RAW_SEARCH


def known_refs(bronze: DataFrame) -> DataFrame:
    """Distinct non-NULL, non-empty references already in bronze (never collected to the driver)."""
    return bronze.select("ref_no").where(F.col("ref_no").isNotNull() & (F.col("ref_no") != "")).distinct()


def search_page_links(search_pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(pages, links)``: page status per ``(crawl_id, page_no)`` and links in document order with refs."""
    pages = search_pages.dropDuplicates(["crawl_id", "page_no"])
    fetched = pages.where(F.col("html").isNotNull()).select("crawl_id", "page_no", "html")
    located = _arrow_pass(_spread(fetched), ["crawl_id", "page_no"], RAW_SEARCH, "locate_search", ["html"])
    status = pages.select("crawl_id", "page_no", F.col("html").isNull().alias("failed")).join(
        located.select("crawl_id", "page_no", F.coalesce(F.col("raw.has_rows"), F.lit(False)).alias("has_rows")),
        ["crawl_id", "page_no"], "left")
    links = located.select("crawl_id", "page_no", F.posexplode("raw.links").alias("pos", "href"))
    links = links.withColumn("ref_no", ref_from_url(F.col("href")))
    return status, links


def frontier(search_pages: DataFrame, bronze: DataFrame, max_pages: int = 1) -> tuple[DataFrame, DataFrame]:
    """``(walk, new_links)``: per crawl the pages walked and stop reason; unknown links on walked pages."""
    if max_pages < 1:
        raise ValueError("max_pages must be at least 1")
    status, links = search_page_links(search_pages)
    known = known_refs(bronze).withColumn("_known", F.lit(True))
    flagged = links.join(known, "ref_no", "left").withColumn("_new", F.col("_known").isNull()).drop("_known")
    new_per_page = flagged.groupBy("crawl_id", "page_no").agg(F.count(F.when(F.col("_new"), 1)).alias("_new_links"))
    crawls = search_pages.select("crawl_id").distinct()
    grid = crawls.select("crawl_id", F.explode(F.sequence(F.lit(1), F.lit(max_pages))).alias("page_no"))
    pages = (grid.join(status, ["crawl_id", "page_no"], "left").join(new_per_page, ["crawl_id", "page_no"], "left")
             .withColumn("_new_links", F.coalesce("_new_links", F.lit(0))))
    reason = (F.when(F.col("failed").isNull(), F.lit("missing")).when(F.col("failed"), F.lit("failed"))
              .when(~F.col("has_rows"), F.lit("empty")).when(F.col("_new_links") == 0, F.lit("nothing_new")))
    # The walk ends before a bad page, or right after a page without new links.
    end = F.when(reason == "nothing_new", F.col("page_no")).otherwise(F.col("page_no") - 1)
    # A page without new links ends the walk before the next page's status is ever looked at.
    stops = pages.where(reason.isNotNull()).select(
        "crawl_id", F.struct(end.alias("walked"), F.col("page_no"), reason.alias("reason")).alias("s"))
    first_stop = stops.groupBy("crawl_id").agg(F.min("s").alias("s"))
    walk = (crawls.join(first_stop, "crawl_id", "left")
            .select("crawl_id", F.coalesce(F.col("s.walked"), F.lit(max_pages)).cast("int").alias("pages_walked"),
                    F.coalesce(F.col("s.reason"), F.lit("max_pages")).alias("stop_reason")))
    new_links = (flagged.where(F.col("_new")).join(walk.select("crawl_id", "pages_walked"), "crawl_id")
                 .where(F.col("page_no") <= F.col("pages_walked"))
                 .select("crawl_id", "page_no", "pos", "href", "ref_no"))
    counts = new_links.groupBy("crawl_id").agg(F.count(F.lit(1)).alias("new_links"))
    walk = walk.join(counts, "crawl_id", "left").select(
        "crawl_id", "pages_walked", F.coalesce("new_links", F.lit(0)).cast("long").alias("new_links"), "stop_reason")
    return walk, new_links


MARKER = r"(?is)<input\b[^>]*\bname\s*=\s*[\"']?data\[parts_list\]\[1\]\[ref_no\]"


def fetch_health_daily(detail_pages: DataFrame) -> DataFrame:
    """Per UTC fetch day: pages, failed fetches, pages without listing markup, distinct URLs, failed share."""
    p = detail_pages.select(F.to_date("fetched_at").alias("fetch_date"), "url",
                            F.col("html").isNull().alias("_failed"),
                            (F.col("html").isNotNull() & ~F.col("html").rlike(MARKER)).alias("_unmarked"))
    return p.groupBy("fetch_date").agg(
        F.count(F.lit(1)).alias("pages"), F.count(F.when(F.col("_failed"), 1)).alias("failed"),
        F.count(F.when(F.col("_unmarked"), 1)).alias("unmarked"), F.count_distinct("url").alias("distinct_urls"),
        (F.count(F.when(F.col("_failed"), 1)) / F.count(F.lit(1))).alias("failed_share"))
