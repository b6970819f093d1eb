"""Graph jobs over the similar-items edge list: connected components and PageRank.

Both iterate joins and aggregations over edge and node tables; the driver only reads one number per
round (how many labels changed, or the largest rank change). Lineage is cut with reliable checkpoints
in the session's checkpoint folder, so a lost executor recomputes at most a few rounds.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearlake.session import checkpoint_root


def similar_edges(similar: DataFrame) -> DataFrame:
    """Directed distinct edges listing -> suggested listing, without NULL targets and self-loops."""
    return (similar.where(F.col("similar_ref_no").isNotNull() & (F.col("similar_ref_no") != F.col("listing_ref_no")))
            .select(F.col("listing_ref_no").alias("src"), F.col("similar_ref_no").alias("dst")).distinct())


def connected_components(edges: DataFrame, checkpoint_every: int = 2) -> DataFrame:
    """Component of each node: the smallest node id in it (binary string order), plus component size.

    Min-label propagation with pointer jumping: each round a node takes the smallest label among its
    neighbours and its label's label, so labels converge in about log(diameter) rounds after spreading.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    und = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))) \
        .distinct().checkpoint()
    labels = und.groupBy(F.col("src").alias("node")).agg(F.least(F.min("dst"), F.first("src")).alias("label"))
    labels = labels.checkpoint()
    held: list[DataFrame] = []
    for i in itertools.count():
        spread = und.join(labels.withColumnRenamed("node", "src"), "src").groupBy(F.col("dst").alias("node")) \
            .agg(F.min("label").alias("nb"))
        jumped = labels.alias("l").join(labels.alias("p"), F.col("l.label") == F.col("p.node"), "left") \
            .select(F.col("l.node").alias("node"), F.coalesce(F.col("p.label"), F.col("l.label")).alias("jl"))
        new = (labels.join(spread, "node", "left").join(jumped, "node", "left")
               .select("node", F.least("label", F.coalesce("nb", "label"), F.coalesce("jl", "label")).alias("new"),
                       "label"))
        new = new.checkpoint() if (i + 1) % checkpoint_every == 0 else new.persist()
        changed = new.where(F.col("new") < F.col("label")).count()
        for old in held:
            old.unpersist()
        held = [new]
        labels = new.select("node", F.col("new").alias("label"))
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(F.col("node").alias("ref_no"), F.col("label").alias("component_id"),
                                              "component_size")


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-8, checkpoint_every: int = 5) -> DataFrame:
    """PageRank with dangling mass spread evenly; iterates until the largest relative change is below ``tol``.

    With damping d the remaining error is at most d / (1 - d) (about 5.7) times the last change, so the
    default tolerance leaves ranks accurate to well within 1e-6 relative. Joins are merged on both sides, as
    broadcasting the ranks would send them through the driver in every round.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    e = edges.select("src", "dst").distinct()
    nodes = e.select(F.col("src").alias("node")).unionByName(e.select(F.col("dst").alias("node"))).distinct()
    out_deg = e.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).cast("double").alias("deg"))
    nodes = nodes.join(out_deg.hint("merge"), "node", "left").checkpoint()
    n = nodes.count()
    ranks = nodes.select("node", "deg", F.lit(1.0 / n).alias("rank"))
    dangling = ranks.where(F.col("deg").isNull()).agg(F.sum("rank")).first()[0] or 0.0
    edges_deg = e.join(out_deg.withColumnRenamed("node", "src").hint("merge"), "src").checkpoint()
    held: list[DataFrame] = []
    for i in itertools.count():
        contrib = (edges_deg.join(ranks.select(F.col("node").alias("src"), "rank").hint("merge"), "src")
                   .groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("rank") / F.col("deg")).alias("c")))
        new = (ranks.join(contrib.hint("merge"), "node", "left")
               .select("node", "deg", "rank", (F.lit((1 - damping) / n) + F.lit(damping) *
                                               (F.coalesce("c", F.lit(0.0)) + F.lit(dangling / n))).alias("new")))
        new = new.checkpoint() if (i + 1) % checkpoint_every == 0 else new.persist()
        stats = new.agg(F.max(F.abs(F.col("new") - F.col("rank")) / F.col("new")).alias("d"),
                        F.sum(F.when(F.col("deg").isNull(), F.col("new"))).alias("dangling")).first()
        for old in held:
            old.unpersist()
        held = [new]
        dangling = stats["dangling"] or 0.0
        ranks = new.select("node", "deg", F.col("new").alias("rank"))
        if stats["d"] is not None and stats["d"] < tol:
            break
    return ranks.select(F.col("node").alias("ref_no"), "rank")
