"""From bronze rows to parsed listing snapshots.

A snapshot is a bronze row with a non-NULL ``ref_no``. Several bronze rows can share ``(ref_no, scraped_at)``
(the same scrape landed under two URLs); the one with the lowest ``source_key`` represents the snapshot, its
children included. The JSON document is parsed once, after that choice, with the text schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gearlake.schemas import DOCUMENT_TEXT
from gearlake.session import scratch_dir

def choose_snapshots(bronze: DataFrame) -> DataFrame:
    """One bronze row per ``(ref_no, scraped_at)``: the lowest ``source_key``; NULL references excluded.

    Rows sharing a snapshot key are rare, so the keys of the rows they shadow are found from the three narrow
    key columns and written to the shared scratch folder. The planner then knows their real size and chooses
    how to leave them out of bronze.
    """
    keyed = bronze.where(F.col("ref_no").isNotNull())
    k = keyed.select("ref_no", "scraped_at", "source_key")
    groups = (k.groupBy("ref_no", "scraped_at").agg(F.count(F.lit(1)).alias("_n"), F.min("source_key").alias("_keep"))
              .where(F.col("_n") > 1))
    shadowed = k.join(groups, ["ref_no", "scraped_at"]).where(F.col("source_key") != F.col("_keep")).select("source_key")
    path = scratch_dir(bronze.sparkSession, "shadowed-keys")
    shadowed.write.parquet(path)
    return keyed.join(bronze.sparkSession.read.schema(shadowed.schema).parquet(path), "source_key", "left_anti")


def parse_once(df: DataFrame, value: Column, into: str) -> DataFrame:
    """Add ``value`` as column ``into``, evaluated exactly once per row.

    The value is produced by a one-element ``explode`` (a Generate node). Filters and projections above it
    then refer to the column instead of inlining the expression: without the barrier, a filter on a
    derived field is pushed down by substituting the whole expression, and a JSON parse referenced by
    many fields would run once per field.
    """
    return df.select("*", F.explode(F.array(value)).alias(into))


def parse_document(df: DataFrame, column: str = "raw_json", into: str = "doc") -> DataFrame:
    """Parse a listing document column with the text schema (all scalars kept as their JSON text).

    The parse stays an ordinary projection so that Catalyst can prune it to the fields a query reads;
    filters on parsed fields are rare here. (Validation, which filters on checks over many fields, parses
    behind :func:`parse_once` instead.)
    """
    return df.withColumn(into, F.from_json(F.col(column), DOCUMENT_TEXT))


def snapshots(bronze: DataFrame) -> DataFrame:
    """Chosen snapshots with the parsed document in column ``doc``.

    Columns: source_key, ref_no, url, scraped_at, ingested_at, doc. Only the document fields a caller
    reads are parsed: Catalyst prunes the ``from_json`` schema to the accessed fields.
    """
    chosen = choose_snapshots(bronze.select("source_key", "ref_no", "url", "scraped_at", "raw_json",
                                            "ingested_at"))
    return parse_document(chosen).drop("raw_json")
