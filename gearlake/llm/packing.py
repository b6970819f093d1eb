"""Packing documents into training sequences by hierarchical best fit.

Every task tokenizes its documents and packs their pieces locally, largest first, each into the open
sequence that it fills best. Sequences that are nearly full are final. The underfull ones are dealt to fewer
tasks and packed again as items of their own size, round by round, until one task has seen all that is left
or a round no longer saves sequences. No task holds more than a bounded number of pieces at a time.
"""

from __future__ import annotations

import functools
import json
import sys
import zlib
from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer, pre_tokenizers

from gearlake.llm.store import saved

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need not have the package

# The split of texts that byte-level BPE vocabularies of this kind are made for.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MEMO = 400_000  # words whose ids a task remembers
PIECE_FIELDS = "doc_id long, piece int, start long, length long, ids_crc32 long"


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class _Words(dict):
    """Ids of words with the space before them, encoded when first met."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace():
            raise ValueError("white space after the space: it belongs to one token with its neighbours")
        ids = self.encode(" " + word)
        if len(self) < MEMO:
            self[word] = ids
        return ids


class Encoder:
    """Token ids of texts as little-endian unsigned 32-bit integers, equal to ``Tokenizer.encode``.

    A space between two other characters always begins a new part of the text, so words are encoded by
    themselves and looked up when they come again. Vocabularies of another kind encode whole texts.
    """

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        split, found = self.tokenizer.pre_tokenizer, json.loads(vocabulary)["model"]
        self.fast = None
        if (self.tokenizer.normalizer is None and isinstance(split, pre_tokenizers.ByteLevel) and split.use_regex
                and not split.add_prefix_space and not found.get("ignore_merges")):
            ids = found["vocab"]
            merged = [ids["".join(m if isinstance(m, list) else m.split(" "))] for m in found["merges"]]
            if merged == sorted(merged):  # ids in the order of the merges serve as ranks
                symbols = byte_symbols()
                ranks = {bytes(symbols[c] for c in t): i for t, i in ids.items() if t not in self.special}
                self.fast = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.words = _Words(self._plain)

    def _plain(self, text: str) -> bytes:
        return array("I", self.fast.encode_ordinary(text)).tobytes()

    def encode(self, text: str) -> bytes:
        if self.fast is None or any(s in text for s in self.special):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        first, *words = text.split(" ")
        try:
            return self._plain(first) + b"".join([self.words[w] for w in words])
        except ValueError:
            return self._plain(text)


def cut(ids: bytes, length: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces; all but the first have full length."""
    n = len(ids) // 4
    first = n % length or length
    return [(0, min(first, n))] + [(s, length) for s in range(first, n, length)]


def _pieces(batches: Iterator[pa.RecordBatch], vocabulary: str, length: int, end_id: int,
            keep_ids: bool) -> Iterator[pa.RecordBatch]:
    encoder, end = Encoder(vocabulary), np.array([end_id], dtype="<u4").tobytes()
    for batch in batches:
        rows, kept = [], []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids = encoder.encode(text.as_py() or "") + end
            for i, (start, n) in enumerate(cut(ids, length)):
                piece = ids[4 * start:4 * (start + n)]
                rows.append((doc_id, i, start, n, zlib.crc32(piece)))
                kept += [np.frombuffer(piece, dtype="<i4")] * keep_ids
        types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
        columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)] if rows else [pa.array([], t) for t in types]
        names = [f.split()[0] for f in PIECE_FIELDS.split(", ")]
        if keep_ids:
            columns, names = [*columns, pa.array(kept, pa.list_(pa.int32()))], [*names, "ids"]
        yield pa.RecordBatch.from_arrays(columns, names)


def token_pieces(docs: DataFrame, tokenizer_file: str, length: int = 2048, end_id: int = 0,
                 keep_ids: bool = False) -> DataFrame:
    """Pieces of at most ``length`` tokens per document, the document's ids being followed by ``end_id``.

    Columns: doc_id, piece, start (ids of the document before the piece), length, ids_crc32 and, if asked
    for, the ids themselves. A NULL text counts as empty and has one piece with just ``end_id``.
    """
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        functools.partial(_pieces, vocabulary=Path(tokenizer_file).read_text("utf-8"), length=length, end_id=end_id,
                          keep_ids=keep_ids), PIECE_FIELDS + ", ids array<int>" * keep_ids)


def best_fit(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Bin number of each item: largest items first, each into the open bin with the least sufficient room."""
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]  # by room left
    rooms, n, found = 0, 0, np.empty(len(sizes), dtype=np.int64)  # bit r of rooms: a bin has room r
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        enough = rooms >> size
        if enough:
            room = size + (enough & -enough).bit_length() - 1
            chosen = open_bins[room].pop()
            if not open_bins[room]:
                rooms ^= 1 << room
        else:
            room, chosen, n = capacity, n, n + 1
        if room > size:
            open_bins[room - size].append(chosen)
            rooms |= 1 << (room - size)
        found[item] = chosen
    return found


def _pack(batches: Iterator[pa.RecordBatch], capacity: int, at_once: int) -> Iterator[pa.RecordBatch]:
    """Pack rows (fill, members) into fewer rows of the same form, about ``at_once`` members at a time."""
    def packed(table: pa.Table) -> pa.RecordBatch:
        fill = table.column("fill").to_numpy()
        bins = best_fit(fill, capacity)
        order = np.argsort(bins, kind="stable")
        members = table.column("members").combine_chunks().take(pa.array(order))
        ends = np.concatenate(([0], np.cumsum(members.value_lengths().to_numpy())))
        last = np.concatenate(([0], np.cumsum(np.bincount(bins))))
        joined = pa.ListArray.from_arrays(pa.array(ends[last], pa.int32()), members.flatten())
        total = np.bincount(bins, weights=fill).astype(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(total), joined], ["fill", "members"])

    held, count = [], 0
    for batch in batches:
        if len(batch):
            held.append(batch)
            count += len(batch.column("members").flatten())
        if count >= at_once:
            yield packed(pa.Table.from_batches(held))
            held, count = [], 0
    if held:
        yield packed(pa.Table.from_batches(held))


def _placed(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[pa.RecordBatch]:
    """One row per member of each sequence, with the sequence and the length of the members before it."""
    for batch in batches:
        members = batch.column("members")
        pieces, counts = members.flatten(), members.value_lengths().to_numpy()
        lengths = pieces.field("length").to_numpy()
        before = np.cumsum(lengths) - lengths
        offsets = before - np.repeat(before[np.cumsum(counts) - counts], counts)
        sequence = np.repeat(batch.column("sequence_id").to_numpy(), counts)
        yield pa.RecordBatch.from_arrays([*pieces.flatten(), pa.array(sequence, pa.int64()), pa.array(offsets, pa.int64())],
                                         names)


def pack(pieces: DataFrame, capacity: int = 2048, nearly_full: float = 0.99, at_once: int = 500_000) -> DataFrame:
    """Rows of ``pieces`` with a ``sequence_id`` and their ``offset`` in it; no sequence exceeds ``capacity``.

    ``pieces`` has a column ``length`` from 1 to ``capacity``; its other columns are carried along. A sequence
    filled to ``nearly_full`` is final. ``at_once`` bounds the pieces that a task holds while it packs.
    """
    fields = F.struct(*pieces.columns)
    bins = pieces.select(F.col("length").alias("fill"), F.array(fields).alias("members"))
    step = functools.partial(_pack, capacity=capacity, at_once=at_once)
    final, rest = [], saved(bins.mapInArrow(step, bins.schema), "packed")
    before = None
    while True:
        full = F.col("fill") >= nearly_full * capacity
        final.append(rest.where(full))
        underfull, members = rest.where(~full).agg(F.count(F.lit(1)), F.sum(F.size("members"))).first()
        tasks = -(-(members or 0) // at_once)
        if not underfull or before is not None and (before[0] == 1 or underfull > 0.999 * before[1]):
            final.append(rest.where(~full))
            break
        before = tasks, underfull
        rest = saved(rest.where(~full).repartition(tasks, F.xxhash64("members")).mapInArrow(step, bins.schema),
                     "packed")
    sequences = functools.reduce(DataFrame.unionByName, final).select(
        F.monotonically_increasing_id().alias("sequence_id"), "members")
    placed = StructType([*pieces.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return sequences.mapInArrow(functools.partial(_placed, names=placed.names), placed)


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = 2048, end_id: int = 0,
                   keep_ids: bool = False) -> DataFrame:
    """Pack the tokens of all documents into sequences of at most ``length`` tokens.

    Returns the rows of :func:`token_pieces` with ``sequence_id`` and ``offset``. Repeated rows are packed as
    often as they occur, a NULL ``doc_id`` is carried along, and other columns of ``docs`` are not read.
    """
    return pack(token_pieces(docs, tokenizer_file, length, end_id, keep_ids), length)
