"""Connected components of an undirected graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearlake.llm.store import saved


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """One star step: connect neighbours of each node to the smallest id next to it.

    ``edges`` has ``a > b``. The large star moves a node's larger neighbours, the small star its smaller
    ones and the node itself. Minima are partial aggregates joined back, so a node with very many
    neighbours is split over tasks by the skew handling of adaptive execution.
    """
    if larger:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        moved = both.join(least, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")) \
            .unionByName(least.select("a", F.col("m").alias("b")))
    return moved.where(F.col("a") > F.col("b")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``(node, component_id)`` for every node with an edge; the component is its smallest node id.

    ``edges`` has two long columns ``a`` and ``b`` in any direction; NULLs, loops and repeated edges are
    ignored. Large and small stars alternate until the edges no longer change, which takes a number of
    rounds that grows with the logarithm of the graph. Each round is written to the shared checkpoint folder.
    """
    edges = saved(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct(), "edges")
    state = None
    while True:
        now = tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == state or not now[0]:
            break
        state, edges = now, saved(_stars(_stars(edges, True), False), "edges")
    roots = edges.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("component_id"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component_id")).unionByName(roots)
