"""Licence scans: an exact set-similarity join between blocks of all documents and licence notices.

A block is a line or, as notices are often wrapped, a window of words across lines. Windows overlap so far that
one of them holds any notice whole, with room for half as many other words in between. A block contains a notice
if it has at least a threshold share of the notice's tokens: its distinct pairs of words that follow each other, so that
the same words in other places don't count. The join finds every such pair of block and notice. Tokens are ordered by
how many documents have the rarer of their words, rarest first, so that a short prefix of each side must share one: only
blocks and notices that do are compared (prefix filter), and of those only pairs with enough tokens in the block
(length filter) and enough left after the shared one (positional filter). Tokens that are in no notice can't add to an
overlap and are left out of the blocks. Documents that lack the words for every notice have no blocks.

Plain phrases, such as "mit license", are found as consecutive words besides. All work stays in Spark
expressions. ``docs`` must give its rows in the same order if a task is repeated, as a table does.
"""

from __future__ import annotations

import functools
import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gearlake.llm.quality import once

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Wording of common licence notices, by label.
NOTICES = (
    ("mit", "Released under the MIT License."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction"),
    ("apache", "Licensed under the Apache License, Version 2.0."),
    ("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by", "Licensed under CC BY 4.0 International."),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0."),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0."),
)

# All characters below 128 but digits, letters and the line feed.
BETWEEN = "[\\x00-\\x09\\x0B-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+"


def notice_words(text: str) -> list[str]:
    """Words of a notice, in the way that texts are split."""
    return re.findall(r"[0-9a-z]+", text.lower())


def notice_tokens(text: str) -> list[str]:
    words = notice_words(text)
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:])})


def word_pairs(words: Column) -> Column:
    """Neighbours in an array of words."""
    return F.zip_with(words, F.slice(words, F.lit(2), F.size(words)), lambda a, b: F.concat(a, F.lit(" "), b))


def spaced_lines(text: Column) -> Column:
    """A text in lower case with each run of characters between words as one space; line feeds stay."""
    return F.lower(F.regexp_replace(text, BETWEEN, " "))


def token_order(lines: DataFrame, notices) -> list[str]:
    """The notices' tokens by the number of documents that have the rarer of their two words, rarest first.

    ``lines`` has the column ``spaced``. At most one count per word of the notices reaches the driver.
    """
    vocabulary = sorted({w for _, text in notices for w in notice_words(text)})
    present = F.array_intersect(F.split("spaced", "[ \\n]+"), F.array(*map(F.lit, vocabulary)))
    counts = {w: n for w, n in lines.select(F.explode(present).alias("word")).groupBy("word").count().collect()}
    tokens = {t for _, text in notices for t in notice_tokens(text)}
    return sorted(tokens, key=lambda t: (min(counts.get(w, 0) for w in t.split()), t))


def needed(tokens: list[str], threshold: float) -> int:
    return math.ceil(threshold * len(tokens) - 1e-9)


def notice_prefixes(docs: DataFrame, notices, order: list[str], threshold: float) -> DataFrame:
    """A row (token, label, tokens, need, after) per notice and token of its prefix; ``after`` tokens come later."""
    rows = []
    for label, text in notices:
        tokens = sorted(notice_tokens(text), key=order.index)
        need = needed(tokens, threshold)
        rows += [(t, label, tokens, need, len(tokens) - i - 1) for i, t in enumerate(tokens[:len(tokens) - need + 1])]
    return docs.sparkSession.createDataFrame(rows, "token string, label string, tokens array<string>, need int, after int")


def may_contain(words: Column, notices, threshold: float) -> Column:
    """Whether a text has enough words for any notice; each missing word takes at least one token away."""
    enough = []
    for _, text in notices:
        wanted, tokens = sorted(set(notice_words(text))), notice_tokens(text)
        most_missing = len(tokens) - needed(tokens, threshold)
        enough.append(F.size(F.array_intersect(words, F.array(*map(F.lit, wanted)))) >= len(wanted) - most_missing)
    return functools.reduce(Column.__or__, enough)


def word_windows(words: Column, notices) -> Column:
    """Overlapping windows of an array of words; any run half as long again as the longest notice is in one."""
    longest = max(len(notice_words(text)) for _, text in notices)
    step = -(-longest // 2)
    starts = F.sequence(F.lit(0), F.floor(F.size(words) / step).cast("int"))
    return F.transform(starts, lambda i: F.slice(words, i * step + 1, 4 * step))


def phrase_places(flat: Column, phrase: str) -> Column:
    """(count, first, last) of the places of a phrase in a text whose words stand between single spaces."""
    size = phrase.count(" ") + 1
    spaces = lambda part: F.length(part) - F.length(F.replace(part, F.lit(" ")))
    around = F.split(flat, f" {phrase}(?= )")
    words = spaces(flat) - 1
    found = F.struct((F.size(around) - 1).cast("long").alias("count"),
                     spaces(F.element_at(around, 1)).cast("long").alias("first"),
                     (words - spaces(F.element_at(around, -1)) + 1 - size).cast("long").alias("last"))
    return F.when(F.contains(flat, F.lit(f" {phrase} ")), found)


def scan_licenses(docs: DataFrame, notices=NOTICES, phrases: dict[str, str] = PHRASES,
                  threshold: float = 0.9) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score.

    ``n_base`` counts all places of the phrases, ``first_word`` and ``last_word`` are the smallest and largest
    number of a word where one starts. ``labels`` also has those of every notice that a line or a
    window of words contains at ``threshold`` or more. ``score`` is the largest share found, a phrase counting as 1 and nothing as 0.
    NULL texts count as empty; other columns of ``docs`` are not read.
    """
    texts = docs.select("doc_id", spaced_lines(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("spaced"))
    order = token_order(texts, notices)
    prefixes = notice_prefixes(docs, notices, order, threshold)
    least = min(needed(notice_tokens(text), threshold) for _, text in notices)

    flat = F.concat(F.lit(" "), F.btrim(F.regexp_replace("spaced", "[ \\n]+", " ")), F.lit(" "))
    vocabulary = F.array(*map(F.lit, order))
    known = F.array(*map(F.lit, sorted({w for _, text in notices for w in notice_words(text)})))
    df = once(texts.withColumn("row", F.monotonically_increasing_id()), flat=flat)
    df = once(df, words=F.split(F.btrim("flat"), " "))
    df = once(df, present=F.array_intersect(known, F.col("words")))
    pieces = F.concat(F.transform(F.split("spaced", "\n"), lambda x: F.split(x, " ")), word_windows(F.col("words"), notices))
    blocks = F.filter(F.transform(pieces, lambda b: F.array_intersect(word_pairs(b), vocabulary)), lambda b: F.size(b) >= least)
    df = once(df, blocks=F.when(may_contain(F.col("present"), notices, threshold), F.array_distinct(blocks)))
    df = once(df.drop("spaced", "words", "present"), places=F.array(*[phrase_places(F.col("flat"), p) for p in phrases]))
    some = F.array_compact("places")
    labels = F.array_compact(F.array(*[F.when(F.get("places", F.lit(i)).isNotNull(), F.lit(label))
                                       for i, label in enumerate(phrases.values())]))
    df = df.select(
        "row", "doc_id",
        F.when(F.col("flat") == "  ", 0).otherwise(F.length("flat") - F.length(F.replace("flat", F.lit(" "))) - 1)
        .cast("long").alias("n_words"),
        F.aggregate(some, F.lit(0).cast("long"), lambda n, p: n + p["count"]).alias("n_base"),
        F.array_min(some["first"]).alias("first_word"), F.array_max(some["last"]).alias("last_word"),
        F.array_sort(F.array_distinct(labels)).alias("base"), F.explode_outer("blocks").alias("block"))

    ordered = F.array_intersect(vocabulary, F.col("block"))
    blocks = once(df, ordered=ordered).withColumn(
        "prefix", F.slice("ordered", F.lit(1), F.size("ordered") - least + 1)) \
        .select("*", F.posexplode_outer("prefix").alias("place", "token"))
    possible = (F.size("ordered") >= F.col("need")) & \
        (1 + F.least(F.col("after"), F.size("ordered") - F.col("place") - 1) >= F.col("need"))
    pairs = blocks.join(F.broadcast(prefixes), (blocks.token == prefixes.token) & possible, "left")  # a fixed, short list
    share = F.size(F.array_intersect("tokens", "ordered")) / F.size("tokens")
    facts = ("doc_id", "n_words", "n_base", "first_word", "last_word", "base")
    found = pairs.withColumn("share", F.when(share >= threshold - 1e-9, share)).groupBy("row").agg(
        *[F.first(c).alias(c) for c in facts], F.max("share").alias("share"),
        F.collect_set(F.when(F.col("share").isNotNull(), F.col("label"))).alias("more"))
    return found.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", F.array_join("base", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base", "more")), ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))
