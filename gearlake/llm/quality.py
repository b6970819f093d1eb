"""Quality rules for documents, with lines that recur across a host's documents taken out.

Rules on the text alone count its words, repeated lines and repeated word triples. The rule on the corpus
hashes normalised lines, counts the distinct documents of each host that have them, removes the lines above a
limit and rejects documents of which too little is left. Documents with the same normalised lines are copies and
count as one document, so that copies don't turn each other's lines into boilerplate.

All work stays in Spark expressions. Texts are read twice, for the counts and for the verdicts; only line
hashes are shuffled. ``docs`` must give its rows in the same order if a task is repeated, as a table does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gearlake.llm.store import free_prefix, saved

SPACE = " \t\n\x0b\f\r"
NO_SPACE_RUN = "[ \\t-\\r]+"


def once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that later expressions refer to instead of repeating their computation."""
    held = F.explode(F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))).alias("_held")
    return df.select("*", held).select(*df.columns, *[f"_held.{n}" for n in columns])


def words_of(text: Column) -> Column:
    """Words between runs of ASCII white space."""
    trimmed = F.btrim(text, F.lit(SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, NO_SPACE_RUN))


def word_windows(words: Column) -> Column:
    """Windows of three words as (h: hash, i: start), sorted."""
    n = F.greatest(F.size(words), F.lit(1))
    pairs = F.zip_with(words, F.slice(words, 2, n), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    hashes = F.zip_with(pairs, F.slice(words, 3, n), lambda p, c: F.xxhash64(p["a"], p["b"], c))
    full = F.slice(hashes, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0)))
    return F.sort_array(F.transform(full, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))


def repeated_starts(hashed: Column) -> Column:
    """Sorted starts of the windows whose hash has an equal neighbour in the sorted array."""
    n = F.greatest(F.size(hashed), F.lit(1))
    twins = F.zip_with(hashed, F.slice(hashed, 2, n), lambda x, y: F.when(x["h"] == y["h"], F.array(x["i"], y["i"])))
    return F.sort_array(F.array_distinct(F.flatten(F.filter(twins, lambda t: t.isNotNull()))))


def words_within(starts: Column) -> Column:
    """Words inside three-word windows with these sorted starts."""
    n = F.greatest(F.size(starts), F.lit(1))
    steps = F.zip_with(starts, F.slice(starts, 2, n), lambda x, y: F.least(F.lit(3), F.coalesce(y - x, F.lit(3))))
    return F.aggregate(steps, F.lit(0).cast("long"), lambda total, s: total + s)


def text_counts(docs: DataFrame) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words to rows with a non-NULL ``text``."""
    lines = F.filter(F.split("text", "\n"), lambda x: F.btrim(x, F.lit(SPACE)) != "")
    df = once(docs, words=words_of(F.col("text")), lines=lines)
    df = once(df, hashed=word_windows(F.col("words"))) \
        .withColumns({
            "n_words": F.size("words").cast("long"),
            "word_chars": F.length(F.array_join("words", "")).cast("long"),
            "n_symbols": F.length(F.regexp_replace("text", "[^#*$%&|<>]+", "")).cast("long"),
            "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long")}).drop("words", "lines")
    df = once(df, starts=repeated_starts(F.col("hashed"))).drop("hashed")
    return df.withColumn("n_repeat_words", words_within(F.col("starts"))).drop("starts")


def base_failed(min_words: int = 50, max_repeat_percent: int = 50) -> Column:
    return (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))


def normal_lines(text: Column) -> Column:
    """A text in lower case with digits as 0 and single spaces; its lines are compared in this form."""
    return F.regexp_replace(F.regexp_replace(F.lower(text), "[0-9]+", "0"), "[ \\t\\x0b\\f\\r]{2,}|[\\t\\x0b\\f\\r]", " ")


def line_keys(text: Column) -> Column:
    """Normalised lines of a text that aren't blank, as (hash, size in characters)."""
    lines = F.filter(F.transform(F.split(normal_lines(text), "\n"), lambda x: F.btrim(x)), lambda x: x != "")
    return F.transform(lines, lambda x: F.struct(F.xxhash64(x).alias("hash"), F.length(x).alias("size")))


def common_lines(docs: DataFrame, min_documents: int, min_share: float) -> DataFrame:
    """``(host, hash)`` of lines in at least ``min_documents`` and ``min_share`` of the host's distinct documents.

    Documents are told apart by all their lines, since any single one may be shared. ``docs`` has the columns host
    and text.
    """
    # A NULL among a document's hashes stands for the document, so that one pass counts both.
    hashes = F.concat(F.array_distinct(F.col("lines.hash")), F.array(F.lit(None).cast("long")))
    counts = saved(once(docs.select("host", "text"), lines=line_keys(F.col("text"))).where(F.size("lines") > 0)
                   .select("host", F.xxhash64("lines").alias("document"), F.explode(hashes).alias("hash")).distinct()
                   .groupBy("host", "hash").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_documents),
                   "line-counts")
    total = counts.where("hash is null").select("host", F.col("n").alias("total"))
    return counts.where("hash is not null").join(total, "host") \
        .where(F.col("n") >= min_share * F.col("total")).select("host", "hash")


def _hosted(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("host"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))


def judge_documents(docs: DataFrame, min_documents: int = 10, min_share: float = 0.02,
                    min_left: float = 0.3) -> DataFrame:
    """One row per row of ``docs`` with its counts, ``base_failed``, ``kept``, ``left`` and ``common``.

    ``left`` is the share of the document's characters in lines that are not common on its host (column
    ``source``; NULL is a host of its own), ``common`` has the hashes of those that are. A document is kept if it
    passes the rules on its own text and ``left`` is at least ``min_left``. NULL texts count as empty and fail.
    Repeated rows are judged one by one; other columns of ``docs`` are not read.
    """
    common = saved(common_lines(_hosted(docs), min_documents, min_share), "common-lines")
    counts = text_counts(_hosted(docs).withColumn("row", F.monotonically_increasing_id()))
    facts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    lines = counts.select("row", "doc_id", "host", *facts, F.explode_outer(line_keys(F.col("text"))).alias("line")) \
        .select("row", "doc_id", "host", *facts, "line.*")
    judged = lines.join(common.withColumn("common", F.col("hash")), ["host", "hash"], "left").groupBy("row").agg(
        *[F.first(c).alias(c) for c in ("doc_id", *facts)], F.sum("size").alias("all"),
        F.sum(F.when(F.col("common").isNull(), F.col("size"))).alias("rest"), F.collect_set("common").alias("common"))
    failed, left = base_failed(), F.coalesce(F.col("rest") / F.col("all"), F.lit(0.0))
    return judged.select("doc_id", *facts, failed.alias("base_failed"), (~failed & (left >= min_left)).alias("kept"),
                         left.alias("left"), "common")


def clean_documents(docs: DataFrame, min_documents: int = 10, min_share: float = 0.02,
                    min_left: float = 0.3) -> DataFrame:
    """The kept documents, without the lines that are common on their host; columns as in ``docs``.

    ``n_chars`` is brought up to date where there is such a column. Of rows that share a ``doc_id``, all stay if
    one is kept; rows without a ``doc_id`` go.
    """
    common = f"{free_prefix(docs)}common"
    kept = saved(judge_documents(docs, min_documents, min_share, min_left).where("kept").groupBy("doc_id").agg(
        F.array_distinct(F.flatten(F.collect_list("common"))).alias(common)), "kept-documents")
    own = F.filter(F.split("text", "\n"), lambda x: ~F.array_contains(common, F.xxhash64(F.btrim(normal_lines(x)))))
    joined = docs.join(kept.hint("merge"), "doc_id")  # grows with the documents, so it is never broadcast
    cleaned = joined.withColumn("text", F.when(F.size(common) == 0, F.col("text")).otherwise(F.array_join(own, "\n")))
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*docs.columns)
