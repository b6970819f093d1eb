"""Reproducible shuffled shards from a permutation of global row numbers.

Rows are numbered in the order of their ids. A keyed Feistel network permutes the numbers: the place of each
row follows from its number, the number of rows and the seed, without sorting or remembering anything. The
network works on pairs (left, right) of a grid slightly larger than the number of rows, so a place may lie
past the last row; such a place is permuted again until it doesn't, which keeps the whole a permutation. The
shard is the place modulo the number of shards, the slot what is left of it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gearlake.llm.store import saved

ROUNDS = 6
WALK = 64  # a place is outside with a chance under 1 in sqrt(rows), so this is never reached


def feistel(place: Column, rows: int, seed: int) -> Column:
    """One pass of the network over a grid of ``side`` columns and just enough lines for all rows."""
    side = math.isqrt(max(rows - 1, 0)) + 1
    lines = -(-rows // side)
    left, right = F.floor(place / side), F.pmod(place, F.lit(side))
    pair = F.struct(left.alias("l"), right.alias("r"))

    def turn(p: Column, i: Column) -> Column:
        moved = F.pmod(p["l"] + F.pmod(F.xxhash64(F.lit(seed), i, F.lit(0), p["r"]), F.lit(lines)), F.lit(lines))
        return F.struct(moved.alias("l"), F.pmod(
            p["r"] + F.pmod(F.xxhash64(F.lit(seed), i, F.lit(1), moved), F.lit(side)), F.lit(side)).alias("r"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), pair, turn, lambda p: p["l"] * side + p["r"])


def permuted(number: Column, rows: int, seed: int) -> Column:
    """The place from 0 to ``rows - 1`` of each row number, by cycle walking."""
    inside = F.aggregate(F.sequence(F.lit(1), F.lit(WALK)), feistel(number, rows, seed),
                         lambda p, _: F.when(p < rows, p).otherwise(feistel(p, rows, seed)))
    return F.when(inside < rows, inside).otherwise(F.raise_error(F.lit("the walk did not end")).cast("long"))


def numbered(df: DataFrame, *order: str) -> DataFrame:
    """Add ``row_number``, gapless from 0 in the order of the given columns; ties come in any order.

    Sorted ranges are written once; only the number of rows in each range passes through a broadcast.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    held = saved(ranged.withColumn("_id", F.monotonically_increasing_id()), "sorted-rows")
    part = F.shiftright("_id", 33)
    counts = held.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n")).orderBy("_part").collect()
    firsts, total = [], 0
    for row in counts:  # one per partition
        firsts.append((row["_part"], total))
        total += row["_n"]
    starts = df.sparkSession.createDataFrame(firsts, "_part long, _first long")
    place = F.col("_first") + F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))
    return held.withColumn("_part", part).join(F.broadcast(starts), "_part").select(*df.columns, place.alias("row_number"))


def shard_rows(df: DataFrame, shards: int, key: str, seed: int = 11) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard); shards differ by at most one row.

    Equal keys are distinct rows with places of their own; NULL keys come first in the numbering.
    """
    rows = numbered(df, key)
    total = rows.count()
    place = permuted(F.col("row_number"), max(total, 1), seed)
    return rows.withColumn("_place", place).select(
        *df.columns, F.pmod("_place", F.lit(shards)).cast("int").alias("shard"),
        F.floor(F.col("_place") / shards).cast("long").alias("slot"))


def document_sizes(docs: DataFrame) -> DataFrame:
    """``(doc_id, size, text_crc32)``: bytes of the text in UTF-8 plus 8, and its checksum; NULL counts as empty."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
                       F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"))
