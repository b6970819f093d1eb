"""Extraction and discovery over made-up pages that follow the listing site's markup."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
from pyspark.sql import functions as F

from gearlake.functions.text import amount, percent
from gearlake.operators import discovery

T = dt.datetime(2026, 7, 1, 12, 0, 0)
PAGE_URL = "https://parts.example/p/PA9/"

# A made-up listing page exercising the odd cases of the markup.
DETAIL = """<html><body>
<input type="hidden" name="data[parts_list][1][ref_no]" value=" PA9 ">
<div class="price-box"><p class="item-original-price"><del>US$1,234.50</del></p>
<p class="item-price"><b>US$１,０00</b></p><p class="item-save-price"><span class="save-text">$20 (15 %)</span></p></div>
<div class="discount-price-wrap"><div class="exa-icon-text"><div>deal</div></div></div>
<div class="promotion-text"><span class="num-text">1,200</span> viewing</div>
<table class="table-simple table-item"><tr><th>Item Location</th><td> Japan&nbsp;- Kobe </td></tr></table>
<table class="table-simple specs"><tr><th>Make</th><td>A</td></tr><tr><th>Model</th><td>-</td></tr>
<tr><th> </th><td>x</td></tr><tr><th>Make</th><td>B</td></tr></table>
<div class="item-description"><div class="description-text">a  b<br><br> c</div>tail text</div>
<ul class="fn-thumbnails"><li class="thumb"><a data-lightbox="item-image" href="/1.jpg"></a></li>
<li class="thumb"><a data-lightbox="item-image" href="/2.jpg"></a></li>
<li class="thumb"><a data-lightbox="item-image" href="/1.jpg"></a></li>
<li class="thumb"><img data-originalimage="/fallback.jpg"></li></ul>
<select name="delivery_country_select"><option>Pick</option><option selected>Kenya</option></select>
<div class="delivery-select-space"><table class="table-shipping"><tr><td class="calculator-title">Mombasa</td>
<td><span class="text-freight">Sea</span><span class="text-price">ASK</span></td></tr>
<tr><td><div><b>ETD:</b> Jul 20</div><div><b>ETA:</b></div><b>Est. delivery: 20-30 days</b></td></tr></table></div>
<div class="item-similar-and-related-items">
<section class="entry fn-dammy-entry"><a class="fn-image-resize-image-wrapper" href="/p/D/"></a></section>
<section class="entry"><h2>no link</h2></section>
<section class="entry"><a class="fn-image-resize-image-wrapper" data-ref="PA7" href="/p/PA7/"><h2>Seven</h2>
<span class="tile-price">Sale, $5</span></a><div class="text-thumbnail">Hot</div></section>
<section class="entry"><a class="fn-image-resize-image-wrapper" data-ref="PA7" href="https://parts.example/p/PA7/"></a></section>
</div>
<section class="customer-reviews"><a class="all-reviews">1,234 reviews</a>
<div class="score-reviews"><span class="score-star-total full"></span><span class="score-star-total"></span></div>
<div class="review-item-wrap" id="review-11"><div class="review-score"></div>
<div class="review-contents"><div class="name">Sam (Kenya) <span class="date">Mar 4, 2025</span>
<span class="type">Unverified</span></div></div><p class="review-text"> fine </p></div>
<div class="review-item-wrap" id="review-"><div class="review-score"><span class="score-star-review full"></span></div>
<div class="review-contents"><div class="name">Sam</div></div></div>
</section></body></html>"""

NO_BOX = """<html><body><div class="discount-price-wrap"><div class="exa-icon-text"><div>deal</div></div></div>
<div class="promotion-text"><span class="num-text">12</span></div></body></html>"""


def _pages(spark, rows):
    return spark.createDataFrame(rows, "url string, fetched_at timestamp, html string")


def test_amounts(spark):
    df = spark.createDataFrame([(s,) for s in ["US$1,234.50", "ASK", "-5", "Sale, $5", "$20 (15 %)", "１２３"]], "s string")
    got = [(r["a"], r["p"]) for r in df.select(amount(F.col("s")).alias("a"), percent(F.col("s")).alias("p")).collect()]
    assert [float(a) if a is not None else None for a, _ in got] == [1234.5, None, 5.0, None, 20.0, 123.0]
    assert got[4][1] == 15


def _search(rows):
    body = "".join(f'<tr class="list-link-position"><td class="td-name"><a href="/p/{r}/">{r}</a></td></tr>' for r in rows)
    return f"<html><body><table>{body}</table></body></html>"


def test_walk_stops_after_page_without_new_links(spark):
    bronze = spark.createDataFrame([("A",), ("C",)], "ref_no string")
    pages = spark.createDataFrame([("c1", 1, _search(["A", "B"])), ("c1", 2, _search(["C"])), ("c1", 3, _search(["D"])),
                                   ("c2", 1, _search(["A"])), ("c2", 2, None), ("c2", 3, _search(["B"]))],
                                  "crawl_id string, page_no int, html string")
    walk, links = discovery.frontier(pages, bronze, max_pages=3)
    got = {r["crawl_id"]: (r["pages_walked"], r["new_links"], r["stop_reason"]) for r in walk.collect()}
    assert got == {"c1": (2, 1, "nothing_new"), "c2": (1, 0, "nothing_new")}
    assert sorted((r["crawl_id"], r["ref_no"]) for r in links.collect()) == [("c1", "B")]
    nothing_known = spark.createDataFrame([], "ref_no string")
    walk2, links2 = discovery.frontier(pages.where(F.col("crawl_id") == "c2"), nothing_known, max_pages=3)
    assert [(r["pages_walked"], r["stop_reason"]) for r in walk2.collect()] == [(1, "failed")]
    assert [r["ref_no"] for r in links2.collect()] == ["A"]


def test_genuine_rows_are_skipped(spark):
    html = ('<table><tr class="list-link-position list-genuine"><td class="td-name"><a href="/p/G/">g</a></td></tr>'
            '<tr class="list-link-position"><td class="td-name"><a>no href</a></td></tr></table>')
    pages = spark.createDataFrame([("c", 1, html)], "crawl_id string, page_no int, html string")
    walk, links = discovery.frontier(pages, spark.createDataFrame([], "ref_no string"), max_pages=2)
    assert links.count() == 0
    assert [(r["pages_walked"], r["stop_reason"]) for r in walk.collect()] == [(1, "nothing_new")]
