"""Near-duplicate documents by SimHash fingerprints and a Gray-order hierarchical index.

1. Each document gets a 64-bit fingerprint of its word shingles.
2. Two fingerprints within ``d`` bits agree completely on at least one of ``d + 1`` disjoint bit masks.
   Every distinct fingerprint is therefore dealt to one group per mask, keyed by its bits under the mask.
3. A task sorts the fingerprints of its groups by Gray rank, where neighbours share most bits, and builds
   the index over them: an upper node holds the bits that all fingerprints below it share. Walking pairs of
   nodes down from each group's root, a pair is dropped as soon as its shared bits differ in over ``d`` places.
4. Links become components across all groups.

Groups larger than ``block`` fingerprints are cut into blocks, and each pair of blocks is one unit of work,
so that a task's memory stays bounded and no link is lost. A task returns at most one link per fingerprint.
"""

from __future__ import annotations

import functools
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearlake.llm.components import components
from gearlake.llm.store import saved

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need not have the package

SEED = 42
FAN = 8  # children of an index node
PAIRS = 1 << 20  # node pairs expanded at a time


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text: a bit is set if over half of the shingle hashes set it; 0 for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    k = min(shingle_words, len(words))
    starts = np.concatenate(([0], ends[:-1]))[: len(words) - k + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], SEED) for s, e in zip(starts, (ends[k - 1:] - 1).tolist())], dtype="<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], dtype=np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``(doc_id, fingerprint)`` per row of ``docs``; the fingerprint's 64 bits are held as a long."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        functools.partial(_fingerprints, shingle_words=shingle_words), "doc_id long, fingerprint long")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the Gray sequence, in which successive codes differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def build_index(codes: np.ndarray, group: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Levels of the index from the codes up to one root per group, as (pattern, mask, start of the children).

    ``codes`` are sorted by group and Gray rank. ``mask`` has the bits that everything below a node shares,
    ``pattern`` their values.
    """
    levels = [(codes, np.full(len(codes), ~np.uint64(0)), np.arange(len(codes) + 1))]
    while len(group) > 1 and (group[1:] == group[:-1]).any():
        pattern, mask, _ = levels[-1]
        first = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))
        place = np.arange(len(group)) - np.repeat(first, np.diff(np.append(first, len(group))))
        start = np.flatnonzero(place % FAN == 0)
        low, high = np.bitwise_and.reduceat(pattern, start), np.bitwise_or.reduceat(pattern, start)
        shared = np.bitwise_and.reduceat(mask, start) & ~(low ^ high)
        levels.append((low & shared, shared, np.append(start, len(group))))
        group = group[start]
    return levels


def merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the components of a[i] and b[i] in ``label``, which holds the smallest member of each component."""
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label[label] != label).any():
            label[:] = label[label]


def link(codes: np.ndarray, group: np.ndarray, distance: int) -> np.ndarray:
    """For each code the position of the first one that it reaches by links inside its group.

    ``codes`` are sorted by group and Gray rank.
    """
    levels, label = build_index(codes, group), np.arange(len(codes))
    roots = np.arange(len(levels[-1][0]))
    todo = [(len(levels) - 1, roots, roots)]
    while todo:
        at, a, b = todo.pop()
        if len(a) > PAIRS // FAN ** 2 and at:
            half = len(a) // 2
            todo += [(at, a[:half], b[:half]), (at, a[half:], b[half:])]
            continue
        pattern, mask, _ = levels[at]
        near = np.bitwise_count((pattern[a] ^ pattern[b]) & mask[a] & mask[b]) <= distance
        a, b = a[near], b[near]
        if at == 0:
            merge(label, a, b)
        elif len(a):
            start = levels[at][2]
            wide = start[b + 1] - start[b]
            size = (start[a + 1] - start[a]) * wide
            pair = np.repeat(np.arange(len(a)), size)
            place = np.arange(len(pair)) - np.repeat(np.cumsum(size) - size, size)
            x, y = start[a][pair] + place // wide[pair], start[b][pair] + place % wide[pair]
            keep = x <= y
            todo.append((at - 1, x[keep], y[keep]))
    return label


def _links(batches: Iterator[pa.RecordBatch], distance: int, rows: int) -> Iterator[pa.RecordBatch]:
    """Links inside each group of a partition sorted by ``unit``; whole groups are gathered up to about ``rows``."""
    def found(table: pa.Table) -> pa.RecordBatch:
        unit = table.column("unit").to_numpy()
        codes, ids = table.column("fingerprint").to_numpy().view(np.uint64), table.column("doc_id").to_numpy()
        order = np.lexsort((gray_rank(codes), unit))
        unit, codes, ids = unit[order], codes[order], ids[order]
        root = link(codes, unit, distance)
        linked = np.flatnonzero(root != np.arange(len(root)))
        return pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[root[linked]])], ["a", "b"])

    held = None
    for batch in batches:
        new = pa.Table.from_batches([batch])
        held = pa.concat_tables([held, new]) if held is not None else new
        if len(held) < rows:
            continue
        unit = held.column("unit").to_numpy()
        cut = int(np.searchsorted(unit, unit[-1]))  # the last group may go on in the next batch
        if cut:
            yield found(held.slice(0, cut))
            held = held.slice(cut)
    if held is not None and len(held):
        yield found(held)


def fingerprint_links(prints: DataFrame, distance: int = 4, block: int = 4096) -> DataFrame:
    """Edges ``(a, b)`` that connect all fingerprints linked at ``distance`` or fewer bits.

    ``prints`` has distinct fingerprints with one ``doc_id`` each.
    """
    parts, low = [], 0
    for i in range(distance + 1):
        width = (64 - low) // (distance + 1 - i)
        bits = F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit((1 << width) - 1))
        parts.append(F.struct(F.lit(i).alias("mask"), bits.alias("bits")))
        low += width
    dealt = prints.select("doc_id", "fingerprint", F.explode(F.array(*parts)).alias("key")) \
        .select("doc_id", "fingerprint", "key.mask", "key.bits")
    large = saved(dealt.groupBy("mask", "bits").count().where(F.col("count") > block)
                  .select("mask", "bits", F.ceil(F.col("count") / block).alias("blocks")), "large-groups")
    own = F.pmod(F.xxhash64("fingerprint"), F.coalesce("blocks", F.lit(1)))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("blocks", F.lit(1)) - 1))
    units = dealt.join(large, ["mask", "bits"], "left").select("*", own.alias("own")).select("*", other.alias("other")) \
        .select("doc_id", "fingerprint",
                F.xxhash64("mask", "bits", F.least("own", "other"), F.greatest("own", "other")).alias("unit"))
    return units.repartition("unit").sortWithinPartitions("unit").mapInArrow(
        functools.partial(_links, distance=distance, rows=8 * block), "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` per row: documents whose fingerprints link within ``distance`` bits.

    The component is the smallest ``doc_id`` reachable by links. NULL texts and texts without words have
    fingerprint 0, which links like any other. Rows that repeat a ``doc_id`` each get a row; a NULL
    ``doc_id`` gets the component of its fingerprint. Other columns of ``docs`` are not read.
    """
    prints = saved(fingerprints(docs, shingle_words), "fingerprints")
    distinct = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")), "distinct-fingerprints")
    found = saved(components(fingerprint_links(distinct.where("doc_id is not null"), distance)), "components")
    of_print = distinct.join(found, distinct.doc_id == found.node, "left") \
        .select("fingerprint", F.coalesce("component_id", "doc_id").alias("component_id"))
    # One document may have several fingerprints if its id is repeated; its component is then shared through the id.
    return prints.join(of_print, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one(docs: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """The documents with one left of each group of near duplicates: the one with the smallest ``doc_id``.

    Of rows that repeat the ``doc_id`` of a kept document, all stay; rows without a ``doc_id`` stay.
    """
    gone = near_duplicates(docs, shingle_words, distance).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(saved(gone, "near-copies"), "doc_id", "left_anti")
