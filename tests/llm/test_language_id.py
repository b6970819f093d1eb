"""Language identification on invented languages: held-out accuracy and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from gearlake.llm import language_id

SYLLABLES = {"en": "th er in re an he on", "fr": "ou é è aux la que", "de": "sch ü ö ein ch ung", "es": "ción ñ ll rr ar os",
             "it": "zio gli che tto are", "pl": "szcz ł ą ie prz ow"}
SCHEMA = "doc_id long, text string, lang string, score string, row int"


def texts(languages, n, seed=0):
    """Made-up words that share a third of their syllables between languages."""
    rng = random.Random(seed)
    word = lambda lang: "".join(rng.choice(SYLLABLES[rng.choice([lang, lang, "en"])].split()) for _ in range(rng.randrange(1, 4)))
    return [(i, " ".join(word(lang) for _ in range(rng.randrange(5, 60))), lang, "x", i) for i in range(n)
            for lang in [languages[i % len(languages)]]]


@pytest.mark.parametrize("languages", [["en", "fr"], ["en", "fr", "de", "es"], list(SYLLABLES)])
def test_held_out_accuracy(spark, languages):
    model = language_id.train(spark.createDataFrame(texts(languages, 600), SCHEMA))
    found = language_id.predict(spark.createDataFrame(texts(languages, 300, 1), SCHEMA), model, ("doc_id", "lang")).collect()
    assert len(found) == 300 and sum(r.lang == r.lang_pred for r in found) >= 285
    assert all(0 <= r.score <= 1 for r in found)


def test_wrong_bits_are_corrected_and_halfway_texts_flagged():
    """With seven classifiers, one surely wrong answer leaves the language; equal evidence for two is ambiguous."""
    codes = language_id.codewords(4)
    assert min((a != b).sum() for i, a in enumerate(codes) for b in codes[:i]) == 4
    features = np.eye(language_id.FEATURES, dtype=int)[0]
    decoded = lambda margins: language_id.decode(features, language_id.Model(
        list("abcd"), codes, np.tile(margins, (language_id.FEATURES, 1)), np.full(codes.shape, 1 / 7)))
    for k, code in enumerate(codes):
        for bit in range(7):
            wrong = code.astype(float)
            wrong[bit] *= -1
            assert decoded(wrong)[0] == "abcd"[k]
    assert decoded((codes[0] + codes[1]) / 2)[1] < language_id.AMBIGUOUS < decoded(codes[2].astype(float))[1]


def test_odd_rows(spark):
    """NULLs, no letters, repeated rows, a very long text, clashing names; no labels; a single language."""
    rows = [(1, None, "en", "x", 1), (2, "", "fr", "x", 1), (3, "12 ½ ... _ ²", None, None, None), (None, "é", "fr", "x", 1),
            (5, "then " * 700_000, "en", "x", 1), (6, "then other", "en", "x", 1), (6, "then other", "en", "x", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = [(r.doc_id, r.lang_pred) for r in language_id.predict(docs, language_id.train(docs)).collect()]
    assert sorted(found, key=str) == sorted([(1, "und"), (2, "und"), (3, "und"), (None, "fr"), (5, "en"), (6, "en"), (6, "en")], key=str)
    single = language_id.predict(docs, language_id.train(docs.where("lang = 'en'"))).where("doc_id = 6").first()
    assert (single.lang_pred, single.score) == ("en", 1.0)
    none = language_id.train(docs.limit(0))
    assert {r.lang_pred for r in language_id.predict(docs, none).collect()} == {"und"}
    assert language_id.predict(docs.limit(0), none).collect() == []
