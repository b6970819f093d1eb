"""The trie of conversation openings against plain Python. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from gearlake.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, a int"


def plain_trie(rows, more=()):
    turns = defaultdict(list, {c: [] for c in more})
    for c, turn, role, text, *_ in rows:
        if c is not None:
            turns[c].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: [t[2:] for t in sorted(v)] for c, v in turns.items()}
    members, children, sums = defaultdict(list), defaultdict(list), {}
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members[tuple(path[:d])].append(c)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        below = [sums[n] for n in children[node]]
        sums[node] = sum(n for n, _ in below) or 1, (len(members[node]) - 1) * words + sum(s for _, s in below)
    ends = lambda node: ",".join(str(c) for c in sorted(members[node]) if len(paths[c]) == len(node))
    return sorted((min(m), len(n), min(members[n[:-1]]) if n else -1, len(m), len(children[n]), *sums[n],
                   hashlib.sha256(ends(n).encode()).hexdigest()) for n, m in members.items())


def found(frame):
    return sorted(tuple(-1 if x is None else x for x in r) for r in frame.collect())


ODD = [(1, 0, "user", "hello  there\tyou", "x", 1), (2, 0, "user", "hello  there\tyou", "x", 1), (2, 1, None, None, "x", 1),
       (3, None, "user", "hello  there\tyou", None, None), (3, 5, "", "", "x", 1), (4, 0, "user", "b", "x", 1),
       (4, 0, "user", "a", "x", 1), (4, 0, "user", "a", "x", 1), (None, 0, "user", "lost", "x", 1),
       (5, 0, "user", "long " * 200_000, "x", 1), (6, 0, "user", "long " * 200_000, "x", 1)]


@pytest.mark.parametrize("rows, more", [(ODD, [1, 9]), (ODD[:1], []), ([], [7, 8]), ([], [])])
def test_odd_rows(spark, rows, more):
    """NULLs, ties, repeated turns, very long texts, clashing names, conversations without turns, nothing at all."""
    ids = spark.createDataFrame([(i,) for i in more], "conv_id long")
    assert found(prefix_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA), ids)) == plain_trie(rows, more)


def test_large_subtrees_take_several_passes(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "SHARD", 5)
    monkeypatch.setattr(prefix_trie, "FACTOR", 3)
    monkeypatch.setattr(prefix_trie, "IDS", 4)
    rng = random.Random(3)
    rows = [(c, t, "user", "start" if t < 2 and c % 3 else f"word {rng.randrange(3)}", None, None)
            for c in range(60) for t in range(rng.randrange(1, 7))]
    rows += [(100, t, "user", f"turn {t}", None, None) for t in range(80)]
    rows += [(c, t, "user", f"copy {t}", None, None) for c in range(200, 230) for t in range(4)]
    assert found(prefix_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA))) == plain_trie(rows)


def test_queue_spills_and_keeps_order():
    rng, queue, left = random.Random(1), prefix_trie.SpillingQueue(7), []
    for n in range(300):
        item = (rng.randrange(n // 3, n // 3 + 40), rng.randrange(3))
        queue.push(item)
        left.append(item)
        if n % 5 == 0:
            taken = list(queue.pop_upto((n // 3,)))
            assert taken == sorted(i for i in left if i[0] <= n // 3)
            left = [i for i in left if i[0] > n // 3]
    assert list(queue.pop_upto((1000,))) == sorted(left)
