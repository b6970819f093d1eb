"""Language identification with error-correcting output codes.

Every language has a codeword. For each bit, a classifier over hashed byte trigrams tells the languages that have it
set from the others: its weights are the log ratios of trigram frequencies on both sides. A text gets the language
whose codeword is nearest to the classifiers' answers. A wrong answer costs by how sure it was and by how well that
classifier did on texts of the language, so that a few wrong bits are corrected. Where a second codeword is almost
as near, the text is flagged as ambiguous.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need not have the package

ROWS = 20_000  # texts per language to learn from, about; a larger number changes little
FEATURES = 1 << 15
STEP = 1 << 20  # bytes of a text whose trigrams are taken at once
SURE = 4.0  # steepness of the loss; mean log ratios of clear texts are about 1
AMBIGUOUS = 0.2  # score below which a text is flagged

NO_LETTERS = re.compile(r"[\s\d!-/:-@\[-`{-~]+")
PLACE = 2654435761  # a multiplier that spreads trigrams over the features


class Model(NamedTuple):
    languages: list[str]
    codes: np.ndarray  # languages x bits, 1 or -1
    weights: np.ndarray  # features x bits
    trust: np.ndarray  # languages x bits, share of right answers; rows add up to 1


def trigrams(text: str | None) -> np.ndarray | None:
    """How often each feature occurs in the letters of the text; None without a letter."""
    letters = NO_LETTERS.sub(" ", (text or "").lower()).strip()
    if not any(map(str.isalpha, letters)):
        return None
    data, found = np.frombuffer(f" {letters} ".encode(), np.uint8), np.zeros(FEATURES, np.int64)
    for start in range(0, len(data) - 2, STEP):
        part = data[start:start + STEP + 2].astype(np.uint32)
        code = (part[:-2] << 16) + (part[1:-1] << 8) + part[2:]
        found += np.bincount(code * np.uint32(PLACE) >> np.uint32(17), minlength=FEATURES)
    return found


def codewords(languages: int) -> np.ndarray:
    """Codewords far apart: all ways to divide up to five languages, else the best of some random codes."""
    if languages <= 5:
        splits = np.arange(1, 1 << max(0, languages - 1))  # each division once, not again with sides changed
        return np.where(splits >> np.arange(languages)[:, None] & 1, 1, -1)
    rng, best = np.random.default_rng(0), (-1, None)
    for _ in range(100):
        codes = rng.choice([-1, 1], (languages, 10 * languages.bit_length()))
        codes = codes[:, abs(codes.sum(axis=0)) < languages]
        least = min((a != b).sum() for i, a in enumerate(codes) for b in codes[:i])
        best = max(best, (least, codes), key=lambda scored: scored[0])
    return best[1]


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigram counts of the task's texts per language."""
    sums = {}
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            found = trigrams(text)
            if found is not None:
                sums[lang] = sums.get(lang, 0) + found
    for lang, found in sums.items():
        some = np.flatnonzero(found)
        yield pa.record_batch({"lang": pa.array([lang] * len(some)), "item": some, "n": found[some]})


def _answers(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    """How many texts of each language every classifier gets right."""
    right = Counter()
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            found = trigrams(text)
            if found is not None:
                right.update((lang, int(b)) for b in np.flatnonzero(found @ model.weights * model.codes[model.languages.index(lang)] > 0))
    if right:
        langs, bits = zip(*right)
        yield pa.record_batch({"lang": pa.array(langs), "item": np.array(bits), "n": np.array(list(right.values()))})


def _table(counts: DataFrame, languages: list[str], width: int) -> np.ndarray:
    """Summed counts as a matrix of languages x items; its size does not depend on the number of texts."""
    summed = counts.groupBy("lang", "item").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros((len(languages), width))
    rows = [languages.index(lang) for lang in summed["lang"].to_pylist()]
    table[rows, summed["item"].to_numpy()] = summed["n"].to_numpy()
    return table


def train(documents: DataFrame, rows: int = ROWS) -> Model:
    """Learn from ``text`` and ``lang`` of rows where both are there.

    About ``rows`` texts of each language are used, chosen by a hash of the text, so the work of training does not
    grow with the table. Without any labelled text the model knows no language.
    """
    labelled = documents.select(F.col("lang").cast("string"), "text").where("lang is not null and text is not null")
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("size"))
    sizes = sizes.toArrow()
    languages = sorted(sizes["lang"].to_pylist())
    chosen = labelled.join(F.broadcast(documents.sparkSession.createDataFrame(sizes)), "lang").where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < F.col("size") ** -1 * rows * (1 << 30)) \
        .select("lang", "text")
    codes, shape = codewords(len(languages)), "lang string, item long, n long"
    counts = _table(chosen.mapInArrow(_features, shape), languages, FEATURES)
    share = lambda side: (side.T @ counts + 0.5) / (side.T @ counts + 0.5).sum(axis=1, keepdims=True)
    weights = np.log(share(codes > 0) / share(codes < 0)).T if codes.size else np.zeros((FEATURES, 0))
    model = Model(languages, codes, weights, np.ones(codes.shape))
    right = _table(chosen.mapInArrow(lambda batches: _answers(batches, model), shape), languages, codes.shape[1]) + 1
    return model._replace(trust=right / right.sum(axis=1, keepdims=True))


def decode(found: np.ndarray | None, model: Model) -> tuple[str, float]:
    """The nearest codeword's language and how much nearer than the next it is, from 0 to 1."""
    if found is None or not model.languages:
        return "und", 0.0
    if len(model.languages) == 1:
        return model.languages[0], 1.0
    margin = found @ model.weights / found.sum()
    distance = (model.trust * np.logaddexp(0, -SURE * model.codes * margin)).sum(axis=1)
    first, second = np.argsort(distance, kind="stable")[:2]
    return model.languages[first], float(1 - distance[first] / distance[second])


def _predicted(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [decode(trigrams(text.as_py()), model) for text in batch["text"]]
        yield pa.record_batch({"row": batch["row"], "lang_pred": pa.array([lang for lang, _ in found], pa.string()),
                               "score": pa.array([score for _, score in found], pa.float64())})


def predict(documents: DataFrame, model: Model, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``keep`` of each row with ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``, from ``text`` alone.

    A NULL text or one without a letter is ``und`` with score 0, as is every text if the model knows no language.
    Of equally near languages the first by name is taken. Rows that repeat are predicted each.
    """
    rows = documents.select(F.struct(*keep).alias("row"), "text")
    kept = rows.select("row").schema["row"].dataType.simpleString()
    return rows.mapInArrow(lambda batches: _predicted(batches, model), f"row {kept}, lang_pred string, score double") \
        .select("row.*", "lang_pred", "score", (F.col("score") < AMBIGUOUS).alias("ambiguous"))
