"""Tables that already have columns named like helper columns, and sequences of many short pieces."""

from __future__ import annotations

from pyspark.sql import functions as F

from gearlake.llm import mixing, packing, quality, secret_scan

HELPERS = ("_common", "_cuts", "_of", "_text", "_order", "_source", "_copies", "_copy", "_draws", "_sums")


def test_callers_columns_stay(spark):
    """The texts and the password in them are made up for the test."""
    words = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([(i, "a", f"{words} {i} password=abcdefgh12345678") for i in range(5)],
                                 "doc_id long, source string, text string")
    wide = docs.withColumns({name: F.concat(F.lit(name), "doc_id") for name in HELPERS})
    for change in (quality.clean_documents, secret_scan.redact_secrets, mixing.mix_sources):
        plain = sorted(tuple(r) for r in change(docs).collect())
        rows = change(wide).collect()
        assert sorted((r.doc_id, r.source, r.text) for r in rows) == plain
        assert all(r[name] == f"{name}{r.doc_id}" for r in rows for name in HELPERS)


def test_offsets_of_many_short_pieces(spark):
    pieces = spark.range(30_000).select("id", (F.col("id") % 3 + 1).alias("length"))
    sequences = {}
    for r in packing.pack(pieces).collect():
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert sum(map(len, sequences.values())) == 30_000
    for members in sequences.values():
        end = 0
        for offset, length in sorted(members):
            assert offset == end
            end += length
        assert end <= 2048
