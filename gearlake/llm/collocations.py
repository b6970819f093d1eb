"""Phrases whose words belong together, from suffix trees cut off at phrase length.

Every word starts a suffix: itself and the words after it, as many as a phrase may have. Phrase counts are the totals
of the tree that these suffixes form. The tree is partitioned vertically: ranges of prefixes are chosen so that the
suffixes below them fit into a task's memory, and a frequent word's range is divided by the words after it. Each task
builds its subtrees independently, as sorted arrays, and reads the counts from the totals of the leaves. Nodes that
lie across two ranges get their totals from both.

The ranges come from a sample of texts. They decide where a suffix is counted, not what is counted.
"""

from __future__ import annotations

import bisect
import functools
import re
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gearlake.llm.store import saved

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need not have the package

SUBTREE_BYTES = 8 << 20  # text whose suffixes one task holds, about; it takes some 20 times as much memory
CHUNK = 1 << 20  # text that is taken apart at once
SAMPLED = 20_000  # bytes of text per range from which the ranges are chosen
SAMPLED_WORDS = 200  # every so many words of them

# A-Z to a-z, tabs to spaces, ends of pieces to line feeds.
PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz \n\n\n\n\n\n\n\n\n")


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """(language, plain text) of a bounded size, unless a single piece is longer."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy()) // CHUNK
        for rows in np.split(np.arange(len(batch)), np.flatnonzero(np.diff(ends)) + 1):
            texts = {}
            for lang, text in zip(*(batch[c].slice(rows[0], len(rows)).to_pylist() for c in ("lang", "text"))):
                texts.setdefault(lang, []).append(text.encode())
            for lang, some in texts.items():
                text = re.sub(b"  +", b" ", (b"\n".join(some) + b"\n").translate(PLAIN))
                start = 0
                while start < len(text):
                    end = text.find(b"\n", start + CHUNK) + 1 or len(text)
                    yield lang, text[start:end]
                    start = end


def suffixes(text: bytes, depth: int) -> pa.Array:
    """For every word of a plain text the phrase of up to ``depth`` words that starts there."""
    letters = np.frombuffer(text, np.uint8)
    edge = np.flatnonzero(np.diff((letters != 32) & (letters != 10), prepend=False, append=False))
    start, end = edge[::2], edge[1::2]
    piece = np.cumsum(letters == 10, dtype=np.int32)[start]
    last = end.copy()
    for k in range(1, depth):
        last[:-k] = np.where(piece[k:] == piece[:-k], end[k:], last[:-k])
    offsets = np.concatenate([[0], np.cumsum(last - start)])
    width = np.int32 if len(text) * depth < 1 << 31 else np.int64
    places = np.repeat((start - offsets[:-1]).astype(width), last - start)
    places += np.arange(offsets[-1], dtype=width)
    return pa.Array.from_buffers(pa.large_string(), len(start), [
        None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(letters[places])])


def _sampled(batches: Iterator[pa.RecordBatch], depth: int) -> Iterator[pa.RecordBatch]:
    for lang, text in _texts(batches):
        some = suffixes(text, depth)[SAMPLED_WORDS // 2::SAMPLED_WORDS].cast(pa.string())
        yield pa.record_batch({"lang": pa.array([lang] * len(some), pa.string()), "suffix": some})


def _summed(phrases: pa.Array | pa.ChunkedArray, totals: np.ndarray | None = None) -> pa.Table:
    """Distinct phrases with the sum of their totals, one each if none are given."""
    if isinstance(phrases, pa.ChunkedArray):
        phrases = phrases.combine_chunks()
    coded = phrases.dictionary_encode()
    sums = np.bincount(coded.indices.to_numpy(), minlength=len(coded.dictionary)) if totals is None else \
        np.bincount(coded.indices.to_numpy(), totals, len(coded.dictionary)).astype(np.int64)  # exact below 2 ** 53
    return pa.table({"phrase": coded.dictionary, "total": sums})


def _packed(table: pa.Table) -> bytes:
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(table)
    return out.getvalue().to_pybytes()


def _dealt(batches: Iterator[pa.RecordBatch], edges: list[tuple[bytes, bytes]], depth: int) -> Iterator[pa.RecordBatch]:
    """Distinct suffixes with their counts, in one packed row per language and range."""
    for lang, text in _texts(batches):
        counted = _summed(suffixes(text, depth)).sort_by("phrase")
        found, ranges, blocks = counted["phrase"].combine_chunks(), [], []
        at = lambda i: found[i].as_py().encode()
        low = 0
        while low < len(found):
            place = bisect.bisect_right(edges, (lang.encode(), at(low)))
            high = len(found)
            if place < len(edges) and edges[place][0] == lang.encode():
                high = bisect.bisect_left(range(high), edges[place][1], low, key=at)
            ranges.append(place)
            blocks.append(_packed(counted.slice(low, high - low)))
            low = high
        yield pa.record_batch({"range": pa.array(ranges, pa.int32()), "lang": pa.array([lang] * len(ranges), pa.string()),
                               "block": pa.array(blocks, pa.binary())})
        pa.default_memory_pool().release_unused()  # else a worker keeps the most it ever had


def _subtrees(group: pa.Table, edges: list[tuple[bytes, bytes]], depth: int, least: int) -> pa.Table:
    """Totals of the nodes of a range that occur often enough or may go on in the next range; '' stands for all words."""
    place, out = group["range"][0].as_py(), []
    schema = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("total", pa.int64())])
    across = {e[:i].decode(errors="ignore") for _, e in edges[max(0, place - 1):place + 1] for i in range(len(e) + 1)}
    across = pa.array(sorted(across), pa.large_string())
    for lang in pc.unique(group["lang"]).to_pylist():
        blocks = group["block"].filter(pc.equal(group["lang"], lang))
        leaves = pa.concat_tables(pa.ipc.open_stream(b.as_buffer()).read_all() for b in blocks)
        leaves = _summed(leaves["phrase"], leaves["total"].to_numpy())
        words = pc.split_pattern(leaves["phrase"], " ")
        totals = [pa.table({"phrase": pa.array([""], pa.large_string()), "total": [pc.sum(leaves["total"]).as_py()]})]
        for k in range(1, depth + 1):
            deep = pc.greater_equal(pc.list_value_length(words), k)
            node = pc.binary_join(pc.list_slice(words.filter(deep), 0, k), pa.scalar(" ", pa.large_string()))
            nodes = _summed(node, leaves["total"].filter(deep).to_numpy())
            totals.append(nodes.filter(pc.or_(pc.greater_equal(nodes["total"], least), pc.is_in(nodes["phrase"], across))))
        totals = pa.concat_tables(totals)
        out.append(totals.add_column(0, "lang", pa.array([lang] * len(totals), pa.string())).cast(schema))
        del leaves, words, deep, node, nodes, totals
        pa.default_memory_pool().release_unused()
    return pa.concat_tables(out)


def phrase_counts(documents: DataFrame, depth: int = 3, least: int = 10, subtree_bytes: int = SUBTREE_BYTES) -> DataFrame:
    """``(lang, phrase, total)`` for all phrases of up to ``depth`` words with ``least`` occurrences in a language.

    The phrase '' counts all words of the language. Every task is sent the ranges, some 30 bytes for each
    ``subtree_bytes`` of text, so that should grow with the corpus, as far as the executors' memory allows.
    """
    texts = documents.where("text is not null").select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = max(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // subtree_bytes)
    sample = texts.sample(min(1.0, ranges * SAMPLED / max(1, size)), seed=1) \
        .mapInArrow(functools.partial(_sampled, depth=depth), "lang string, suffix string")
    sample = sorted((r["lang"].encode(), r["suffix"].encode()) for r in sample.collect())
    edges = sorted({sample[i * len(sample) // ranges] for i in range(1, ranges)}) if sample else []
    subtrees = texts.mapInArrow(functools.partial(_dealt, edges=edges, depth=depth), "range int, lang string, block binary") \
        .groupBy("range").applyInArrow(lambda group: _subtrees(group, edges, depth, least),
                                       "lang string, phrase string, total long")
    return subtrees.groupBy("lang", "phrase").agg(F.sum("total").alias("total")).where((F.col("total") >= least) | (F.col("phrase") == ""))


def collocations(documents: DataFrame, top: int = 2000, least: int = 10, within: int = 50,
                 subtree_bytes: int = SUBTREE_BYTES) -> DataFrame:
    """The ``top`` phrases of two or three words per language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase with ``a`` occurrences, ``least`` or more, is cut into two parts with ``l`` and ``r`` occurrences; its score
    is a million times a * a / (l * r), rounded down, for the cut where that is lowest (the first of equals). A phrase
    is left out if a longer one around it has ``within`` percent of its occurrences. Ties go to the more frequent
    phrase, then by its bytes. Words are what spaces and tabs separate; no phrase goes over the end of a line or
    ``. , ; : ! ?``. A-Z count as a-z. NULL texts have no words, a NULL language is ``und``. Repeated rows count
    again. Only ``lang`` and ``text`` are read.
    """
    counts = saved(phrase_counts(documents, 3, least, subtree_bytes), "phrase-counts")
    words = F.split("phrase", " ")
    joined = lambda start, length: F.array_join(F.slice(words, start, length), " ")
    phrases = counts.where(F.size(words) > 1).withColumnRenamed("total", "a")
    around = phrases.where(F.size(words) == 3) \
        .select("lang", F.explode(F.array(joined(1, 2), joined(2, 2))).alias("phrase"), F.col("a").alias("around")) \
        .groupBy("lang", "phrase").agg(F.max("around").alias("around"))
    cuts = phrases.join(around, ["lang", "phrase"], "left").where(F.expr(f"around is null or 100 * around < {within} * a")) \
        .select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("cut")) \
        .select("*", joined(F.lit(1), F.col("cut")).alias("first"), joined(F.col("cut") + 1, F.size(words)).alias("rest"))
    part = lambda name, count: counts.select("lang", F.col("phrase").alias(name), F.col("total").alias(count))
    exact = "cast(a as decimal(19, 0)) * a * 1000000 div (cast(l as decimal(19, 0)) * r)"
    scored = cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"]) \
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct(F.expr(exact).alias("score"), "cut", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top) \
        .join(counts.where("phrase = ''").select("lang", F.col("total").alias("n")), "lang") \
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
