"""Text relevance over current listings: BM25 keyword search and TF-IDF similar-listing recommendations."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gearlake.functions.text import tokens
from gearlake.operators.catalog import newest_parts
from gearlake.session import scratch_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need not have the package

# Listings of a make that are compared with as many others in one task.
BLOCK = 32_768
# Tokens compared as a dense matrix, the most frequent ones of a block; the others are looked up.
DENSE_TOKENS = 256
# Listings whose scores a task holds at a time.
ROWS_AT_ONCE = 64


def _documents(parts: DataFrame, sep: str = " ") -> DataFrame:
    latest = newest_parts(parts, ["ref_no", "scraped_at", "make", "title", "description"])
    text = F.concat_ws(sep, F.coalesce("title", F.lit("")), F.coalesce("description", F.lit("")))
    return latest.select("ref_no", "make", tokens(text).alias("toks"))


def text_search(parts: DataFrame, query: str, k: int = 10, k1: float = 1.2, b: float = 0.75) -> DataFrame:
    """Top-k current listings for a keyword query by BM25 over title and description."""
    spark = parts.sparkSession
    docs = _documents(parts)
    q = (spark.createDataFrame([(query,)], "q string").select(F.explode(F.array_distinct(tokens(F.col("q")))).alias("t")))
    n_docs = docs.select(F.count(F.lit(1))).scalar()
    avg_len = docs.select(F.avg(F.size("toks").cast("double"))).scalar()
    terms = docs.select("ref_no", F.size("toks").alias("len"), F.explode("toks").alias("t")) \
        .join(F.broadcast(q), "t", "left_semi")
    tf = terms.groupBy("ref_no", "len", "t").agg(F.count(F.lit(1)).cast("double").alias("f"))
    df = tf.groupBy("t").agg(F.count(F.lit(1)).cast("double").alias("df"))
    idf = F.log(F.lit(1.0) + (n_docs - F.col("df") + 0.5) / (F.col("df") + 0.5))
    norm = F.lit(k1) * (F.lit(1 - b) + F.lit(b) * F.col("len") / avg_len)
    scored = (tf.join(df, "t").withColumn("s", idf * F.col("f") * (k1 + 1) / (F.col("f") + norm))
              .groupBy("ref_no").agg(F.sum("s").alias("score")).where(F.col("score") > 0))
    top = scored.orderBy(F.col("score").desc(), F.col("ref_no")).limit(k)
    return top.select(F.row_number().over(Window.orderBy(F.col("score").desc(), F.col("ref_no"))).cast("int")
                      .alias("rank"), "ref_no", "score")


def tfidf_vectors(parts: DataFrame) -> DataFrame:
    """Sparse TF-IDF weights ``(ref_no, make, t, w)`` of current listings."""
    docs = _documents(parts)
    n_docs = docs.select(F.count(F.lit(1))).scalar()
    tf = docs.select("ref_no", "make", F.explode("toks").alias("t")).groupBy("ref_no", "make", "t") \
        .agg(F.count(F.lit(1)).cast("double").alias("tf"))
    df = tf.groupBy("t").agg(F.count(F.lit(1)).cast("double").alias("df"))
    w = tf.join(df, "t").withColumn("w", F.col("tf") * (F.log((F.lit(n_docs) + 1) / (F.col("df") + 1)) + 1))
    return w.select("ref_no", "make", "t", "w")


def _best(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and value of the ``k`` highest positive scores of each row; of equal ones, the first columns."""
    place = max(scores.shape[1] - k, 0)
    least = np.partition(scores, place, axis=1)[:, place] - 1e-11
    row, column = np.nonzero((scores >= least[:, None]) & (scores > 0))
    score = np.round(scores[row, column], 12)  # sums of the same weights may differ in their last digits
    order = np.lexsort((column, -score, row))
    row, column, score = row[order], column[order], score[order]
    first = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[first], column[first], score[first]


def _closest(block: pa.Table, k: int) -> pa.Table:
    """The ``k`` most similar candidates of each listing asked for, from the token weights of both."""
    block = block.sort_by("ref_no")
    refs = block["ref_no"].to_numpy()
    asked = block["asked"].to_numpy()
    vectors = block["vector"].combine_chunks()
    listing = np.repeat(np.arange(len(refs)), vectors.value_lengths().to_numpy())
    token = vectors.flatten().field("t").dictionary_encode().indices.to_numpy()
    weight = vectors.flatten().field("w").to_numpy()
    weight = weight / np.sqrt(np.bincount(listing, weight * weight, len(refs)))[listing]

    frequency = np.bincount(token)
    place = np.empty(len(frequency), np.int64)
    place[np.argsort(-frequency, kind="stable")] = np.arange(len(frequency))
    token = place[token]  # now 0 is the most frequent one

    def side(chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, tuple[np.ndarray, ...]]:
        """References, dense weights, and the other tokens as ``(listing, token, weight)``."""
        number = np.cumsum(chosen) - 1
        dense = np.zeros((chosen.sum(), min(DENSE_TOKENS, len(frequency))))
        near, far = (chosen[listing] & part for part in (token < DENSE_TOKENS, token >= DENSE_TOKENS))
        dense[number[listing[near]], token[near]] = weight[near]
        return refs[chosen], dense, (number[listing[far]], token[far], weight[far])

    names, dense, (of, rare, share) = side(asked)
    others, other_dense, (other_of, other_rare, other_share) = side(~asked)
    by_token = np.argsort(other_rare, kind="stable")
    other_of, other_rare, other_share = other_of[by_token], other_rare[by_token], other_share[by_token]
    begin, end = np.searchsorted(other_rare, rare), np.searchsorted(other_rare, rare, "right")
    itself = {name: n for n, name in enumerate(others)}
    itself = np.array([itself.get(name, -1) for name in names], np.int64)

    found = []
    for low in range(0, len(names) if len(others) else 0, ROWS_AT_ONCE):
        scores = dense[low:low + ROWS_AT_ONCE] @ other_dense.T
        some = slice(*np.searchsorted(of, (low, low + ROWS_AT_ONCE)))
        times = (end - begin)[some]
        match = np.repeat(begin[some] - np.cumsum(times) + times, times) + np.arange(times.sum())
        np.add.at(scores, (np.repeat(of[some] - low, times), other_of[match]), np.repeat(share[some], times) * other_share[match])
        own = itself[low:low + ROWS_AT_ONCE]
        scores[np.flatnonzero(own >= 0), own[own >= 0]] = 0
        row, column, score = _best(scores, k)
        found.append(pa.table({"ref_no": pa.array(names[row + low], pa.string()),
                               "similar_ref_no": pa.array(others[column], pa.string()), "score": score}))
    schema = pa.schema([("ref_no", pa.string()), ("similar_ref_no", pa.string()), ("score", pa.float64())])
    return pa.concat_tables([schema.empty_table(), *found])


def recommend_similar(parts: DataFrame, k: int = 5, block: int = BLOCK) -> DataFrame:
    """For each current listing, the ``k`` most similar other listings of the same make by TF-IDF cosine.

    The result is exact: all listings of a make are compared. They are dealt into blocks of about ``block``, and each
    task compares two blocks in memory and returns only the best of each listing, so no pairs are stored.
    """
    spark = parts.sparkSession
    vectors = tfidf_vectors(parts).where(F.col("make").isNotNull()) \
        .groupBy("ref_no", "make").agg(F.collect_list(F.struct("t", "w")).alias("vector"))
    path = scratch_dir(spark, "token-weights")
    vectors.write.parquet(path)
    vectors = spark.read.schema(vectors.schema).parquet(path)
    blocks = vectors.groupBy("make").agg(F.ceil(F.count(F.lit(1)) / block).alias("blocks"))
    dealt = vectors.join(blocks, "make").withColumn("own", F.pmod(F.xxhash64("ref_no"), "blocks")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    sides = [dealt.select("make", F.col(a).alias("a"), F.col(b).alias("b"), "ref_no", "vector", F.lit(asked).alias("asked"))
             for a, b, asked in (("own", "other", True), ("other", "own", False))]
    best = sides[0].unionByName(sides[1]).groupBy("make", "a", "b").applyInArrow(
        lambda pairs: _closest(pairs, k), "ref_no string, similar_ref_no string, score double")
    rank = F.row_number().over(Window.partitionBy("ref_no").orderBy(F.col("score").desc(), "similar_ref_no"))
    return best.select("ref_no", rank.cast("int").alias("rank"), "similar_ref_no", "score").where(F.col("rank") <= k)
