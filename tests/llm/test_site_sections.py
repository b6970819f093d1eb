"""Boxes that recur in one section of a site only, on made-up pages."""

from __future__ import annotations

from gearlake.llm import site_text


def test_box_of_a_section_goes(spark):
    box = "<div><p>Written by our team</p></div>"
    rows = [(i, f"http://a.org/{'news' if i < 20 else 'shop' if i < 50 else 'help'}/{i}",
             f"<body>{box if i < 20 else ''}<div><p>This is the own text of page {i}</p></div>") for i in range(80)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.page_id: r.text for r in site_text.main_text(pages).collect()} == {i: f"This is the own text of page {i}" for i in range(80)}
