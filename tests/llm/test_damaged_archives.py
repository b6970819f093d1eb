"""Archives whose payloads differ from their headers; the damage is made up for the test."""

from __future__ import annotations

import base64
import gzip
import hashlib
import pathlib

from gearlake.llm import warc


def test_damage_shows_in_the_digest(spark, tmp_path):
    pages = spark.createDataFrame([(1, "http://a.org", "whole text"), (2, "http://a.org", "other"), (3, "http://a.org", "other")],
                                  "page_id long, url string, html string")
    folder = pathlib.Path(warc.store_of(warc.archive_pages(pages))[1])
    whole = b"".join(gzip.decompress(f.read_bytes()) for f in folder.glob("*.warc.gz"))
    (tmp_path / "a.warc").write_bytes(whole.replace(b"whole text", b"whole tex?"))
    rows = warc.with_read_payloads(spark.read.format("warc").load(str(tmp_path))).collect()
    digest = lambda text: base64.b32encode(hashlib.sha1(text).digest()).decode()
    assert {r.record_id: (r.payload_bytes, r.payload_digest) for r in rows} == {
        "urn:page:1": (10, digest(b"whole tex?")), "urn:page:2": (5, digest(b"other")), "urn:page:3": (5, digest(b"other"))}
