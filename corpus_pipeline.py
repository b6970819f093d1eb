"""From raw documents to packed training sequences, stage by stage.

Every stage takes (spark, documents, folder of the tables) and returns the documents it leaves, with the same
columns; the last returns the packed pieces. ``run`` writes each stage's result and reads it back, so a lost
executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gearlake.llm import mixing, packing, quality, secret_scan, simhash
from gearlake.llm.queries import tokenizer_file
from gearlake.llm.store import saved
from gearlake.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, and common lines from the others."""
    return quality.clean_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one(docs)


def secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in the texts."""
    return secret_scan.redact_secrets(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that small sources weigh more, and shuffle them."""
    return mixing.mix_sources(docs)


def sequence_packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return packing.pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("secrets", secrets),
    ("source mixing", source_mixing),
    ("sequence packing", sequence_packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
