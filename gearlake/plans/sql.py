"""SQL access to the warehouse layers: named views, parameterised queries and the table listing."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gearlake.plans.pipeline import BRONZE_TABLE, read_silver
from gearlake.plans.warehouse import Warehouse
from gearlake.schemas import GOLD_TABLES


def register_layers(wh: Warehouse) -> list[tuple[str, str, str]]:
    """Register every table as a temporary view ``<layer>_<table>``; returns (layer, table, view)."""
    views = [("bronze", BRONZE_TABLE, wh.bronze())]
    views += [("silver", name, df) for name, df in read_silver(wh).items()]
    for name in GOLD_TABLES:
        df = wh.read("gold", name)
        if df is not None:
            views.append(("gold", name, df))
    out = []
    for layer, name, df in views:
        view = f"{layer}_{name}"
        df.createOrReplaceTempView(view)
        out.append((layer, name, view))
    return out


def list_tables(wh: Warehouse) -> DataFrame:
    """The tables of all three layers with their view names."""
    rows = register_layers(wh)
    return wh.spark.createDataFrame(rows, "layer string, table_name string, view_name string")


def warehouse_sql(wh: Warehouse, sql: str, params: dict | None = None, scalar: bool = False):
    """Run a parameterised query (``:name`` markers bound from ``params``) over the registered layers.

    Returns the result DataFrame, or with ``scalar=True`` the single value of its single row.
    """
    register_layers(wh)
    df = wh.spark.sql(sql, args=params or {})
    if scalar:
        row = df.first()
        return None if row is None else row[0]
    return df


def table_counts(wh: Warehouse) -> DataFrame:
    """Every table of the three layers with its current row count."""
    rows = [(layer, name, wh.spark.table(view).count()) for layer, name, view in register_layers(wh)]
    return wh.spark.createDataFrame(rows, "layer string, table_name string, row_count bigint")
