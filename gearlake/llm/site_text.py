"""Main text of web pages, with the templates of their sites removed.

A page is cut into blocks of text inside a tree of elements. Each element has a hash of its whole subtree: tag, class
and everything inside. Spark counts on how many pages of a host, and of each section of it, each subtree occurs.
Subtrees that recur on a large share of these pages belong to a template, and the blocks inside them are deleted.
Menus and footers whose words change from page to page have a second hash, of their shape without the words. It counts
for elements that are mostly links or stand beside the page's content, and only if they have little of the text. A section is the first folder in the address, as parts of a site often have templates of their own.
Pages with the same longest block are copies and count as one, so a republished article is no template.

Parts that HTML itself marks as no main text, such as menus, footers, forms and scripts, go first, and so do
elements whose class, id or role names such a part, unless they hold the page's article or main element. Where a
page has such an element, only text inside it counts.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearlake.llm.store import saved

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need not have the package

# A comment, an element whose content is no text, a tag, or another declaration.
MARKUP = re.compile(r"""
    <!--.*?(?:-->|\Z)
  | <(?P<raw>script|style|noscript|template|svg|math|iframe|object|textarea|title)\b[^>]*+>.*?(?:</(?P=raw)\s*>|\Z)
  | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*')*+)>
  | <(?P<end2>/?)(?P<tag2>[a-z][^\s/>]*+)[^>]*+(?:>|\Z)
  | <[!?/][^>]*+(?:>|\Z)""", re.S | re.I | re.X)
CLASS = re.compile(r"""(?<![^\s"'/])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
NO_TEXT = frozenset("head nav footer aside form button select dialog menu audio video canvas".split())
# Classes, ids and roles of elements that hold no main text.
NO_TEXT_NAMES = frozenset("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments cookie cookies "
                          "disqus footer menu modal nav navbar navigation newsletter notice popup promo related share "
                          "sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
# Elements that hold sentences or parts of a list; their shape says nothing about their use.
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th tr blockquote pre figure figcaption".split())
# A start tag of the key ends an open element of these kinds.
ENDS = {"li": {"li"}, "p": {"p"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
        "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}}
ENDS |= dict.fromkeys("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main "
                      "nav ol pre section table ul".split(), {"p"})


class Element:
    __slots__ = ("tag", "parent", "inside", "shapes", "main", "hidden", "named", "article", "settled", "hash", "shape",
                 "chars", "linked", "number")

    def __init__(self, tag: str, words: str, parent: Element | None):
        self.tag, self.parent, self.inside, self.shapes = tag, parent, [tag, words], [tag, words]
        self.hash = self.shape = self.chars = self.linked = 0
        self.number = -1
        self.main = tag in ("article", "main") or parent is not None and parent.main
        self.article = parent is not None and (parent.article or parent.tag == "article")  # it is inside one
        self.hidden = parent is not None and parent.hidden or tag in NO_TEXT or tag == "header" and not self.main
        self.named = tag not in ("html", "body") and not NO_TEXT_NAMES.isdisjoint(re.split(r"[\s\"']+", words))
        self.settled = False
        if tag in ("article", "main") and not self.article:  # in an article, it's a comment
            e = self
            while e is not None and not e.settled:
                e.named, e.settled = False, True
                e = e.parent

    def close(self) -> None:
        """Hash the subtree, once with its words and once by its shape alone, where a run of equal parts is one."""
        self.hash, self.shape = (xxhash.xxh64_intdigest("\0".join(parts).encode("utf-8", "surrogatepass")) - (1 << 63)
                                 for parts in (self.inside, self.shapes))
        self.inside = self.shapes = None
        if self.parent is not None:
            self.parent.inside.append(str(self.hash))
            if self.parent.shapes[-1] != str(self.shape):
                self.parent.shapes.append(str(self.shape))


def read_page(html: str) -> tuple[list[tuple[str, int]], list[tuple[int, int, int | None, float]]]:
    """Blocks of text in page order, each with the number of the element around it, and these elements.

    An element is (number of the one around it, hash of its subtree, hash of its shape, weight). Only elements that
    may be furniture by their shape have the latter; ``weight`` is 1 if they hold all text of the page, or half of
    that if it is mostly links. Elements that hold the page as a whole have the number -1. An unclosed element ends
    with its parent.
    """
    root = here = Element("", "", None)
    elements, found, text, still_open = [root], [], [], Counter()
    link, linked = False, 0

    def add(part: str) -> None:
        nonlocal linked
        text.append(unescape(part))
        linked += len(text[-1].strip()) * link

    def flush() -> None:
        nonlocal linked
        block = " ".join("".join(text).split())
        text.clear()
        if block:
            here.inside.append(block)
            if not here.hidden:
                found.append((block, here, min(linked, len(block))))
        linked = 0

    def close() -> None:
        nonlocal here
        here.close()
        still_open[here.tag] -= 1
        here = here.parent

    at = 0
    for m in MARKUP.finditer(html):
        if m.start() > at:
            add(html[at:m.start()])
        at = m.end()
        tag = (m["tag"] or m["tag2"] or "").lower()
        if tag in INLINE:
            text += [" "] * (tag == "br")
            link = link if tag != "a" else not (m["end"] or m["end2"])
        elif m["end"] or m["end2"]:
            flush()
            if still_open[tag]:
                while here.tag != tag:
                    close()
                close()
        elif tag:
            flush()
            while here.tag in ENDS.get(tag, ()):
                close()
            if tag not in VOID:
                words = " ".join(CLASS.findall(m["attributes"])).lower() if m["attributes"] else ""
                here = Element(tag, words, here)
                elements.append(here)
                still_open[tag] += 1
    add(html[at:])
    flush()
    while here.parent is not None:
        close()
    for e in elements[1:]:  # an element comes after the one around it
        e.named = e.named or e.parent.named
    found = [b for b in found if not b[1].named]
    length = lambda some: sum(len(block) for block, *_ in some)
    main = [b for b in found if b[1].main]
    if 2 * length(main) >= length(found):  # else the page uses such elements for something else, such as teasers
        found = main

    for block, e, links in found:
        e.chars += len(block)
        e.linked += links
    direct = {id(e) for _, e, _ in found}
    for e in reversed(elements[1:]):
        e.parent.chars += e.chars
        e.parent.linked += e.linked
    beside = {id(e) for e in page_parts(elements, direct)}
    rows = []
    for e in elements:
        if e.chars and e.tag not in ("", "html", "body", "article", "main"):
            e.number = len(rows)
            links = 2 * e.linked >= e.chars
            shape = e.shape if not e.main and e.tag not in PROSE and (links or id(e) in beside) else None
            rows.append((e.parent.number, e.hash, shape, e.chars / root.chars / (2 if links else 1)))
    return [(block, e.number) for block, e, _ in found], rows


def page_parts(elements: list[Element], direct: set[int]) -> list[Element]:
    """The outermost elements that share the page's text among them; none if prose stands beside them."""
    inside = {}
    for e in elements[1:]:
        if e.chars:
            inside.setdefault(id(e.parent), []).append(e)
    e = elements[0]
    while id(e) not in direct and len(inside.get(id(e), ())) == 1:
        e = inside[id(e)][0]
    parts = inside.get(id(e), [])
    return [] if id(e) in direct or any(p.tag in PROSE for p in parts) else parts


def text_blocks(html: str) -> list[tuple[str, int]]:
    """Blocks of text in page order, each with the number of the element around it."""
    return read_page(html)[0]


PAGE = pa.schema([("blocks", pa.list_(pa.struct([("text", pa.string()), ("at", pa.int32())]))),
                  ("elements", pa.list_(pa.struct([("parent", pa.int32()), ("hash", pa.int64()), ("shape", pa.int64()),
                                                   ("weight", pa.float64())])))])


def _pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        read = [read_page(h.as_py() or "") for h in batch.column(2)]
        columns = [pa.array([[dict(zip(("text", "at"), b)) for b in blocks] for blocks, _ in read], PAGE[0].type),
                   pa.array([[dict(zip(("parent", "hash", "shape", "weight"), e)) for e in found] for _, found in read],
                            PAGE[1].type)]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], ["page_id", "url", *PAGE.names])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the blocks of each page that are in no element whose hash or shape is in one of its two lists."""
    for batch in batches:
        texts = []
        for blocks, elements, *lists in zip(*(c.to_pylist() for c in batch.columns[2:])):
            gone, inside = {h for hashes in lists for h in hashes or ()}, []
            for e in elements:
                inside.append(e["hash"] in gone or e["shape"] in gone or e["parent"] >= 0 and inside[e["parent"]])
            texts.append("\n".join(b["text"] for b in blocks if b["at"] < 0 or not inside[b["at"]]))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                         ["page_id", "url", "text"])


def template_elements(pages: DataFrame, min_pages: int, min_share: float, max_weight: float = 0.25) -> DataFrame:
    """``(site, hash)`` of subtrees and shapes on at least ``min_share`` of the different pages of a host or section.

    Subtrees must be on ``min_pages`` pages, shapes on two. A shape that has more than ``max_weight`` of the text of
    its pages holds their content.
    """
    longest = F.array_max(F.transform("blocks", lambda b: F.struct(F.length(b["text"]), F.xxhash64(b["text"]).alias("h"))))
    none = F.lit(None).cast("double")
    marks = F.array_distinct(F.concat(
        F.transform("elements", lambda e: F.struct(e["hash"].alias("hash"), none.alias("weight"))),
        F.transform(F.filter("elements", lambda e: e["shape"].isNotNull()),
                    lambda e: F.struct(e["shape"].alias("hash"), e["weight"].alias("weight")))))
    keyed = pages.select("host", "section", longest["h"].alias("page"), marks.alias("marks")).where("page is not null") \
        .select(F.explode(F.array("host", "section")).alias("site"), "page", "marks")
    total = keyed.select("site", "page").distinct().groupBy("site").agg(F.count(F.lit(1)).alias("total"))
    found = keyed.select("site", "page", F.explode("marks").alias("mark")).groupBy("site", "page", "mark.hash") \
        .agg(F.sum("mark.weight").alias("weight")).groupBy("site", "hash") \
        .agg(F.count(F.lit(1)).alias("n"), F.avg("weight").alias("weight")) \
        .where((F.col("weight").isNull() & (F.col("n") >= min_pages)) | ((F.col("weight") <= max_weight) & (F.col("n") >= 2)))
    return found.join(total, "site").where(F.col("n") >= min_share * F.col("total")).select("site", "hash")


def main_text(pages: DataFrame, min_pages: int = 10, min_share: float = 0.4) -> DataFrame:
    """``(page_id, url, text, n_chars)`` per row of ``pages``: the blocks outside the site's template, one per line.

    A template is on at least ``min_pages`` pages, or two if its shape tells: among fewer, a sentence that articles
    happen to share looks the same.
    White space inside a block counts as one space. Pages without such text, NULL pages among them, get an empty
    one. A NULL or odd ``url`` belongs to the host ''. Other columns are not read.
    """
    address = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host = F.lower(F.regexp_extract(address, "^[a-zA-Z]+://([^/?#]*)", 1))
    folder = F.regexp_extract(address, "^[a-zA-Z]+://[^/?#]*/([^/?#]+)/", 1)
    page_id = f"page_id {pages.schema['page_id'].dataType.simpleString()}"
    parsed = pages.select("page_id", F.col("url").cast("string"), F.col("html").cast("string")).mapInArrow(
        _pages, f"{page_id}, url string, blocks array<struct<text:string,at:int>>, "
                "elements array<struct<parent:int,hash:bigint,shape:bigint,weight:double>>")
    held = saved(parsed.withColumns({"host": F.xxhash64(host), "section": F.xxhash64(host, folder)}), "page-blocks")
    # A list is at most 1 / min_share times as long as the average page has elements.
    gone = saved(template_elements(held, min_pages, min_share).groupBy("site").agg(
        F.collect_list("hash").alias("gone")), "templates")
    of = lambda site: gone.select(F.col("site").alias(site), F.col("gone").alias(f"{site}_gone"))
    return held.join(of("host"), "host", "left").join(of("section"), "section", "left") \
        .select("page_id", "url", "blocks", "elements", "host_gone", "section_gone") \
        .mapInArrow(_texts, f"{page_id}, url string, text string").withColumn("n_chars", F.length("text").cast("long"))
