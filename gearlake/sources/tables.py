"""Input tables stored as one Parquet dataset per table under a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``; scans stay lazy so filters and projections reach Parquet."""
    return spark.read.parquet(table_path(base_dir, name))


def read_bronze(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "listings_raw")
