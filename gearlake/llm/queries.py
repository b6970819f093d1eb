"""The corpus operators applied to whole tables, each as (spark, folder of the tables) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gearlake.llm import (collocations, language_id, licenses, mixing, neighbours, packing, quality, secret_scan, sharding,
                          simhash, site_text, warc)
from gearlake.sources.tables import read_table

SHARDS = 24


def tokenizer_file() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every token of all documents in training sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file())


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices in all documents."""
    return licenses.scan_licenses(read_table(spark, tables_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of all embeddings at a cosine of 0.95 or more."""
    return neighbours.near_embeddings(read_table(spark, tables_dir, "embeddings"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word and line counts of all documents and whether each is kept."""
    return quality.judge_documents(read_table(spark, tables_dir, "documents")).drop("common")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, repeated or left out so that small sources weigh more, in random order."""
    return mixing.mix_sources(read_table(spark, tables_dir, "documents"))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document in a reproducible shuffle over 24 shards of equal row counts."""
    sizes = sharding.document_sizes(read_table(spark, tables_dir, "documents"))
    return sharding.shard_rows(sizes, SHARDS, "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def _named(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    kinds = F.array(*[F.lit(r.kind) for r in secret_scan.RULES])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(kinds, s["rule"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and places of the secrets in all documents; the digest covers the first three kinds."""
    found = secret_scan.find_secrets(read_table(spark, tables_dir, "documents"))
    of_rule = lambda n: F.size(F.filter("spans", lambda s: s["rule"] == n)).cast("long")
    counts = [of_rule(n).alias(f"n_{r.kind}") for n, r in enumerate(secret_scan.RULES[:3])]
    base = F.filter("spans", lambda s: s["rule"] < 3)
    return found.select("doc_id", *counts, F.sha2(_named(base), 256).alias("base_sha256"),
                        _named(F.col("spans")).alias("spans"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near duplicates that it belongs to."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    return site_text.main_text(read_table(spark, tables_dir, "pages"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC archives and list the records with the size and digest of what the archives hold."""
    path = warc.archive_pages(read_table(spark, tables_dir, "pages"))
    page = lambda name: F.nullif(F.substring_index(name, ":", -1), F.lit("")).cast("long")
    return warc.with_read_payloads(spark.read.format("warc").load(path)).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"))


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of two or three words that belong together most, per language of the documents."""
    return collocations.collocations(read_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of all documents, learned from the labels of two thirds of them; the others are held out."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = language_id.train(documents.where(~held_out))
    return language_id.predict(documents.withColumn("held_out", held_out), model, ("doc_id", "held_out"))
