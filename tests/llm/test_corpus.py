"""The corpus operators against plain Python on small made-up tables."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import pathlib
import zlib
from array import array

import numpy as np
import pytest

from gearlake.llm import (mixing, neighbours, packing, quality, secret_scan, sharding, site_text,
                          warc)


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_packing_rounds(spark):
    pieces = spark.range(5000).selectExpr("id", "1 + id * 7919 % 60 length")
    rows = packing.pack(pieces, 100, at_once=300).collect()
    used = {}
    for r in rows:
        used[r.sequence_id] = used.get(r.sequence_id, 0) + r.length
    assert len(rows) == 5000 and max(used.values()) <= 100 and len(used) < sum(used.values()) / 100 * 1.03


def test_common_lines_go_and_copies_do_not_count(spark):
    """Made-up pages of one host: 30 share a footer, 30 are copies, one is little more than the footer."""
    body = lambda i: " ".join(f"w{chr(97 + i % 26)}{chr(97 + i // 26)}{j:03d}x".replace("0", "o") for j in range(60))
    letters = lambda i: "".join(chr(97 + int(c)) for c in f"{i:04d}")
    own = lambda i: " ".join(letters(i * 60 + j) for j in range(60))
    footer = " ".join(f"footer{letters(j)}" for j in range(70))
    short = " ".join(letters(9000 + j) for j in range(5))
    long = lambda i: " ".join(own(i + k) for k in (0, 40, 80))
    rows = [(i, long(i) + "\n" + footer) for i in range(30)] + \
        [(100 + i, body(3) + "\n" + own(99)) for i in range(30)] + [(200, short + "\n" + footer)]
    docs = spark.createDataFrame([(i, t, "h", len(t)) for i, t in rows], "doc_id long, text string, source string, n_chars long")
    kept = {r.doc_id: r for r in quality.clean_documents(docs, min_documents=20, min_share=0.1).collect()}
    assert set(kept) == {i for i, _ in rows} - {200}
    assert kept[0].text == long(0) and kept[0].n_chars == len(kept[0].text)
    assert kept[100].text == rows[30][1]


def test_trigram_queries():
    assert secret_scan.trigram_query("[0-9a-f]{16,}") is None
    assert secret_scan.trigram_query("(ab|abcd)?x") is None
    assert set(secret_scan.trigram_query("AKIA[A-Z]+|tok_?en")) == {
        frozenset({"aki", "kia"}), frozenset({"tok", "oke", "ken"}), frozenset({"tok", "ok_", "k_e", "_en"})}
    for rule in secret_scan.RULES:
        assert (secret_scan.trigram_query(rule.pattern) is None) == (rule.kind == "hex")


def test_embeddings(spark, monkeypatch):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(12, 16))
    vectors = [base[i % 12] * (1 + i) + rng.normal(size=16) * 0.22 * (1 + i) for i in range(300)] + [base[0]] * 20
    rows = [(i, [float(x) for x in v], "x") for i, v in enumerate(vectors)]
    odd = [(900, None), (901, []), (902, [0.0] * 16), (903, [float("nan")] * 16), (904, [None] * 16), (905, [1.0, 2.0])]
    table = spark.createDataFrame(rows + [(i, v, None) for i, v in odd], "vec_id long, embedding array<double>, cell string")
    monkeypatch.setattr(neighbours, "CELL", 50)
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    label = np.arange(len(vectors))
    for _ in label:
        label = np.array([label[row].min() for row in linked])
    found = {r.vec_id: r for r in neighbours.near_embeddings(table).collect()}
    assert [found[i].n_links for i in range(len(vectors))] == (linked.sum(axis=1) - 1).tolist()
    assert [found[i].component_id for i in range(len(vectors))] == label.tolist()
    assert all(found[i].n_links == 0 and found[i].kept for i, _ in odd)


def test_mixing(spark):
    docs = spark.range(20000).selectExpr("id doc_id", "repeat('x', 50) text", "if(id % 4 = 0, null, 'big') source", "1 mean")
    weights = spark.createDataFrame([(None, 1.0), ("big", 1.0)], "source string, weight double")
    rows = mixing.mix_sources(docs, weights).groupBy("source").count().collect()
    assert all(abs(r["count"] - 10000) < 500 for r in rows) and len(rows) == 2
    assert mixing.mix_sources(docs.limit(0)).count() == 0


@pytest.mark.parametrize("rows", [1, 2, 3, 10, 97, 1000])
def test_permutation(spark, rows):
    places = spark.range(rows).select(sharding.permuted(sharding.F.col("id"), rows, 1)).collect()
    assert sorted(r[0] for r in places) == list(range(rows))


def test_site_templates(spark):
    """Made-up pages of one site with a recurring box, an article without end tags, and odd markup."""
    page = lambda i: (f"<html><body><nav>menu</nav><div class=box><p>Same <b>box</b></p></div><div><p>Own&amp;text {i} with "
                      f"more\n words<p>second&nbsp;{i}<script>x('</p>')</script></div><footer>f</footer>")
    rows = [(i, "http://a.org/x", page(i), "z") for i in range(20)]
    rows += [(50, "http://b.org", "<article><h1>T</h1><div class='comments'>no</div>a < b <i>c</i>", ""), (51, None, None, "")]
    found = {r.page_id: r for r in site_text.main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string, row string")).collect()}
    assert found[3].text == "Own&text 3 with more words\nsecond 3" and found[3].n_chars == len(found[3].text)
    assert found[50].text == "T\na < b c" and found[51].text == ""


def test_archives(spark):
    html = ["<p>é</p>", "same", "same", None, "", "WARC/1.1\r\n\r\n" * 5]
    pages = spark.createDataFrame([(i, f"http://a.org/{i}\n", h, "x") for i, h in enumerate(html)],
                                  "page_id long, url string, html string, payload string")
    path = warc.archive_pages(pages)
    rows = {r.record_id: r for r in spark.read.format("warc").load(path).collect()}
    digest = lambda h: base64.b32encode(hashlib.sha1((h or "").encode()).digest()).decode()
    for i, h in enumerate(html):
        r = rows[f"urn:page:{i}"]
        again = {1: "urn:page:2", 3: "urn:page:4"}.get(i)
        assert (r.payload_digest, r.payload_bytes, r.refers_to) == (digest(h), len((h or "").encode()), again)
        assert r.payload is None if again else bytes(r.payload) == (h or "").encode()
    only = spark.read.format("warc").option("payload", "false").load(path).where("record_type = 'revisit'")
    assert {(r.record_id, r.payload) for r in only.collect()} == {("urn:page:1", None), ("urn:page:3", None)}


def test_archives_of_other_writers(spark, tmp_path):
    pages = spark.createDataFrame([(i, "http://a.org", f"page {i} " * 5000) for i in range(5)],
                                  "page_id long, url string, html string")
    folder = pathlib.Path(warc.store_of(warc.archive_pages(pages))[1])
    whole = b"".join(gzip.decompress(f.read_bytes()) for f in folder.glob("*.warc.gz"))
    records = [b"WARC/1.1" + r for r in whole.split(b"WARC/1.1")[1:]]
    (tmp_path / "plain.warc").write_bytes(whole)
    (tmp_path / "packed.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    found = spark.read.format("warc").load(str(tmp_path)).where("record_id <> 'urn:page:3'").collect()
    assert sorted(bytes(r.payload).decode() for r in found) == sorted(f"page {i} " * 5000 for i in (0, 1, 2, 4) * 2)
    few = spark.read.format("warc").option("payload", "false").load(str(tmp_path)).where("record_id = 'urn:page:3'")
    assert [(r.payload_bytes, r.payload) for r in few.collect()] == [(35000, None)] * 2
