"""Search by meaning: exact nearest items by the cosine of their text vectors."""

from __future__ import annotations

import heapq
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need not have the package


def directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows scaled to length 1, and which rows have a direction: only finite numbers, not all zero."""
    top = np.abs(vectors).max(axis=1, initial=0)
    usable = np.isfinite(top) & (top > 0)
    scaled = vectors[usable] / top[usable, None]  # before squaring, so that no component over- or underflows
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True), usable


def _nearest(batches: Iterator[pa.RecordBatch], query: np.ndarray, k: int) -> Iterator[pa.RecordBatch]:
    """The task's ``k`` best items; only these leave it."""
    best = []
    for batch in batches:
        rows = batch.filter(pc.fill_null(pc.equal(pc.list_value_length(batch["vector"]), len(query)), False))
        if not len(rows):
            continue
        vectors = pc.list_flatten(rows["vector"]).to_numpy(zero_copy_only=False).astype(float).reshape(len(rows), -1)
        unit, usable = directions(vectors)
        scores = np.round(unit @ query, 9) + 0.0
        ids = rows["id"].to_numpy(zero_copy_only=False)[usable]
        order = np.lexsort([ids, -scores])[:k]
        best = heapq.nsmallest(k, best + [(-s, i) for s, i in zip(scores[order].tolist(), ids[order].tolist())])
    yield pa.record_batch({"id": pa.array([i for _, i in best], pa.int64()), "score": pa.array([-s for s, _ in best], pa.float64())})


def semantic_search(items: DataFrame, query: Sequence[float] | None = None, k: int = 10, id_column: str = "vec_id",
                    vector_column: str = "embedding") -> DataFrame:
    """``rank, <id>, score`` of the ``k`` items whose vectors point most nearly where ``query`` does.

    Every item with a usable vector of the query's length is compared, so the result is exact; equal scores (cosines
    rounded to 9 decimals) go to the lower id. Vectors that are NULL, empty, all zero or hold NULL or non-finite numbers
    are skipped, as are items without an id. Without ``query``, the vector of the lowest id with a usable one is taken;
    if there is none, nothing is found. A query without a direction is an error.
    """
    rows = items.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector")) \
        .where("id is not null and vector is not null")
    if query is None:
        usable = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
        found = rows.where(usable).orderBy("id").limit(1).collect()
        query = found[0]["vector"] if found else [1.0]
    unit, usable = directions(np.asarray([query], dtype=float))
    if not usable.all():
        raise ValueError("the query vector must hold finite numbers that are not all zero")
    best = rows.mapInArrow(lambda batches: _nearest(batches, unit[0], k), "id long, score double") \
        .orderBy(F.desc("score"), "id").limit(k)
    return best.select(F.row_number().over(Window.orderBy(F.desc("score"), "id")).cast("int").alias("rank"),
                       F.col("id").alias(id_column), "score")
