"""Ordered per-key computations that stay balanced when one key holds a large share of all rows.

A plain ``Window.partitionBy(key).orderBy(t)`` sends every row of a key to one task. These helpers split
each key's sequence into time buckets (UTC days by default): the ordered work runs per ``(key, bucket)``,
and only one summary row per ``(key, bucket)`` crosses bucket borders, so the per-key window runs over at
most one row per day instead of over every row of the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _day(c: str) -> Column:
    return F.to_date(F.col(c))


def with_previous(df: DataFrame, key: str, order: list[str], values: list[str], prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<v>`` columns: the values of the immediately preceding row of the same key.

    ``order`` must order the rows of a key totally (its first column is a timestamp). The first row of a
    key gets NULLs.
    """
    t = order[0]
    b = df.withColumn("_bucket", _day(t))
    w = Window.partitionBy(key, "_bucket").orderBy(*order)
    inner = b.withColumn("_first_in_bucket", F.row_number().over(w) == 1)
    for v in values:
        inner = inner.withColumn("_lag_" + v, F.lag(v).over(w))
    last = (b.groupBy(key, "_bucket")
            .agg(F.max(F.struct(*[F.col(c) for c in order], *[F.col(v).alias("v_" + v) for v in values])).alias("_last")))
    wb = Window.partitionBy(key).orderBy("_bucket")
    carried = last.select(key, "_bucket", F.lag("_last").over(wb).alias("_before"))
    out = inner.join(carried, [key, "_bucket"], "left")
    for v in values:
        out = out.withColumn(prefix + v, F.when(F.col("_first_in_bucket"), F.col("_before.v_" + v))
                             .otherwise(F.col("_lag_" + v)))
    return out.drop("_bucket", "_first_in_bucket", "_before", *["_lag_" + v for v in values])


def carry_forward(df: DataFrame, key: str, order: list[str], value: str, out: str) -> DataFrame:
    """``out`` = the last non-NULL ``value`` at or before each row of the same key (forward fill)."""
    b = df.withColumn("_bucket", _day(order[0]))
    w = (Window.partitionBy(key, "_bucket").orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    inner = b.withColumn("_ff", F.last(value, ignorenulls=True).over(w))
    summary = (b.where(F.col(value).isNotNull()).groupBy(key, "_bucket")
               .agg(F.max_by(F.col(value), F.struct(*[F.col(c) for c in order])).alias("_bucket_last")))
    buckets = b.select(key, "_bucket").distinct().join(summary, [key, "_bucket"], "left")
    wb = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    prior = buckets.select(key, "_bucket", F.last("_bucket_last", ignorenulls=True).over(wb).alias("_prior"))
    return (inner.join(prior, [key, "_bucket"], "left")
            .withColumn(out, F.coalesce(F.col("_ff"), F.col("_prior")))
            .drop("_bucket", "_ff", "_prior"))


def trailing_mean(df: DataFrame, key: str, t: str, value: str, out: str, days: int = 7) -> DataFrame:
    """Mean of non-NULL ``value`` over the key's rows with ``t`` in ``(t - days, t]``, as a double.

    A value is added when its row comes and taken away ``days`` later, so the frame's sum is a running sum: the work
    is linear in the rows however many fall into one frame. Time is cut into chunks of ``days``, which spreads a hot
    key over as many partitions as it has chunks. A chunk starts with the values of the one before and takes each away
    in its turn. ``value`` must be exact (whole or decimal) for the sums to be.
    """
    span = days * 86400 * 1_000_000
    at = F.unix_micros(t)
    chunk = F.floor(at / F.lit(span))
    event = lambda where, when, sign: F.struct(where.alias("chunk"), when.alias("at"), F.lit(sign).alias("sign"))
    own = df.select("*", chunk.alias("_chunk"), at.alias("_at"), F.lit(1).alias("_sign"))
    carried = df.where(F.col(value).isNotNull()) \
        .select(key, value, F.explode(F.array(event(chunk + 1, (chunk + 1) * span - 1, 1), event(chunk + 1, at + span, -1))).alias("_e")) \
        .select(key, value, F.col("_e.chunk").alias("_chunk"), F.col("_e.at").alias("_at"), F.col("_e.sign").alias("_sign"),
                F.lit(True).alias("_carried"))
    so_far = Window.partitionBy(key, "_chunk").orderBy("_at").rangeBetween(Window.unboundedPreceding, 0)
    total, n = F.sum(F.col(value) * F.col("_sign")).over(so_far), F.sum(F.when(F.col(value).isNotNull(), F.col("_sign"))).over(so_far)
    return own.unionByName(carried, allowMissingColumns=True).withColumn("_s", total).withColumn("_n", n) \
        .where("_carried is null").withColumn(out, F.when(F.col("_n") > 0, F.col("_s").cast("double") / F.col("_n"))) \
        .drop("_chunk", "_at", "_sign", "_carried", "_s", "_n")


def exact_median(df: DataFrame, groups: list[str], value: str, out: str = "median", weight: str | None = None) -> DataFrame:
    """Exact median per group (mean of the two middle values for an even count), NULL groups included.

    A row counts as ``weight`` rows, or as one.

    Rows are first reduced to counts per distinct ``(group, value)`` with a partial aggregate, so a group
    holding most rows is combined map-side; the ordered pass runs over distinct values only.
    """
    nn = df.where(F.col(value).isNotNull())
    g = [F.col(c) for c in groups]
    counts = nn.groupBy(*g, F.col(value).alias("_v")).agg((F.sum(weight) if weight else F.count(F.lit(1))).alias("_c"))
    w = Window.partitionBy(*g).orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    wall = Window.partitionBy(*g)
    cum = (counts.withColumn("_hi", F.sum("_c").over(w)).withColumn("_n", F.sum("_c").over(wall))
           .withColumn("_lo", F.col("_hi") - F.col("_c") + 1))
    lo_rank = F.floor((F.col("_n") + 1) / 2)
    hi_rank = F.ceil((F.col("_n") + 1) / 2)
    picked = cum.where(((F.col("_lo") <= lo_rank) & (F.col("_hi") >= lo_rank))
                       | ((F.col("_lo") <= hi_rank) & (F.col("_hi") >= hi_rank)))
    return picked.groupBy(*g).agg(F.avg(F.col("_v").cast("double")).alias(out))


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on keys where NULL equals NULL (groups with NULL keys are groups too)."""
    r = right.select(*[F.col(k).alias("_r_" + k) for k in keys], *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(r["_r_" + k]) for k in keys]
    return left.join(r, cond, how).drop(*["_r_" + k for k in keys])
