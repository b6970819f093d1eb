"""Phrase counts and scores against plain Python on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from gearlake.llm import collocations

SCHEMA = "doc_id long, text string, lang string, phrase string, total int, cut string"


def plain_collocations(rows, top, least):
    counts = defaultdict(Counter)
    for _, text, lang, *_ in rows:
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts[lang or "und"].update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    result = []
    for lang, found in counts.items():
        n, often = sum(a for p, a in found.items() if len(p) == 1), {p: a for p, a in found.items() if a >= least and len(p) > 1}
        ranked = []
        for p, a in often.items():
            if len(p) == 2 and any(100 * b >= 50 * a for q, b in often.items() if len(q) == 3 and p in (q[:2], q[1:])):
                continue
            score, _, l, r = min((10 ** 6 * a * a // (found[p[:k]] * found[p[k:]]), k, found[p[:k]], found[p[k:]])
                                 for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), l, r))
        result += [(lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(result)


def made_up(seed, texts):
    """Few words, so that many phrases repeat; one text is very long, one phrase fills a third of all places."""
    rng = random.Random(seed)
    vocabulary = ["a", "a\x01b", "B", "é", "日本", "ab", "of", "the", "x1", "ZZ", "a-b", "𝒳"]
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r\n", " \x0b"]) for _ in range(n))
    rows = [(i, text(rng.randrange(60)), rng.choice(["en", "de\n", None]), "x", 1, None) for i in range(texts)]
    return rows + [(900, text(9000), "en", None, None, None), (901, None, "en", None, None, None), (902, "", "fr", None, None, None),
                   (903, " \t\n ", "fr", None, None, None), (904, "of the " * 4000, "en", None, None, None), rows[0]]


@pytest.mark.parametrize("rows", [made_up(1, 300), [(1, "lone", None, None, None, None)], []])
def test_equals_plain_python(spark, rows, monkeypatch):
    monkeypatch.setattr(collocations, "CHUNK", 2000)
    monkeypatch.setattr(collocations, "SAMPLED_WORDS", 7)
    found = collocations.collocations(spark.createDataFrame(rows, SCHEMA), top=60, least=3, subtree_bytes=1000).collect()
    assert sorted(tuple(r) for r in found) == plain_collocations(rows, 60, 3)
