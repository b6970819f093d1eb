"""Mixing sources to target weights by Poisson replication.

Each source gets a mean repetition rate: its target share of the mixture over its present share. A document
then occurs a Poisson distributed number of times with that mean, found by inverting the distribution at a
number between 0 and 1 that is hashed from a seed and the document. No document needs to know of another,
so the result is the same on any cluster, and expected shares are exact. The copies are shuffled globally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gearlake.llm.store import free_prefix, saved

HIGHEST_MEAN = 500.0  # exp(-mean) must be a normal number; higher means are sums of draws


def uniform(seed: int, *of: Column) -> Column:
    """A number in [0, 1) hashed from columns."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *of), 11) / F.lit(float(1 << 53))


def cumulative(mean: Column) -> Column:
    """P(X <= k) for k = 0, 1, ... of a Poisson distribution, as far as doubles can tell it from 1."""
    terms = F.sequence(F.lit(1), (mean + 12 * F.sqrt(mean) + 20).cast("int"))
    start = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("sums"))

    def add(state: Column, k: Column) -> Column:
        p = state["p"] * mean / k
        return F.struct(p.alias("p"), F.concat(state["sums"], F.array(F.element_at(state["sums"], -1) + p)).alias("sums"))

    return F.aggregate(terms, start, add, lambda state: state["sums"])


def tempered_weights(docs: DataFrame, exponent: float = 0.7) -> DataFrame:
    """``(source, weight)``: the share of text of each source to a power under 1, which raises small sources."""
    return docs.groupBy("source").agg(F.pow(F.sum(F.length("text")).cast("double"), F.lit(exponent)).alias("weight"))


def repetition_rates(docs: DataFrame, weights: DataFrame) -> DataFrame:
    """``(source, mean)`` so that the mixture has as much text as ``docs`` and the target shares of it.

    ``weights`` has one row per source with a weight of 0 or more, in any unit. Sources without a weight, or
    with a NULL one, get the mean 0; sources without text get 0 as well.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.length("text")).cast("double").alias("size"))
    known = sizes.join(weights.select(F.col("source").alias("of"), "weight"), F.col("source").eqNullSafe(F.col("of"))) \
        .where("size > 0 and weight > 0").select("source", "size", "weight")
    totals = known.agg(F.sum("weight").alias("all_weight"), F.sum("size").alias("kept_size"))
    every = sizes.agg(F.sum("size").alias("all_size"))
    # Both totals are single rows.
    return known.join(F.broadcast(totals), how="cross").join(F.broadcast(every), how="cross") \
        .select("source", (F.col("weight") / F.col("all_weight") * F.col("all_size") / F.col("size")).alias("mean"))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, seed: int = 17) -> DataFrame:
    """The rows of ``docs``, each repeated or left out so that sources reach their target weights, in random order.

    ``weights`` is as for :func:`repetition_rates`; without it, :func:`tempered_weights` apply. Columns are those
    of ``docs``. Rows that repeat a ``doc_id`` and its text share one draw. A NULL source is a source.
    """
    rates = repetition_rates(docs, tempered_weights(docs) if weights is None else weights)
    of, draws, sums, text, copies, copy, order = (
        free_prefix(docs) + name for name in ("source", "draws", "sums", "text", "copies", "copy", "order"))
    n_draws = F.ceil(F.col("mean") / HIGHEST_MEAN).cast("int")
    rates = saved(rates.select(F.col("source").alias(of), n_draws.alias(draws),
                               cumulative(F.col("mean") / n_draws).alias(sums)), "repetition-rates")
    drawn = F.aggregate(
        F.sequence(F.lit(1), F.col(draws)), F.lit(0),
        lambda n, i: n + F.size(F.filter(sums, lambda c: c <= uniform(seed, F.col("doc_id"), F.col(text), i))))
    counted = docs.withColumn(text, F.xxhash64("text")) \
        .join(rates, F.col("source").eqNullSafe(F.col(of))).withColumn(copies, drawn)
    repeated = counted.where(F.col(copies) > 0).select(
        *docs.columns, text, F.explode(F.sequence(F.lit(1), F.col(copies))).alias(copy))
    shuffled = repeated.withColumn(order, F.xxhash64(F.lit(seed + 1), "doc_id", text, copy))
    return shuffled.repartition(order).sortWithinPartitions(order).select(*docs.columns)
