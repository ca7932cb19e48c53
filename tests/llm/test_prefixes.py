"""The trie of conversations equals one that is grown turn by turn."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from seatledger.llm.prefixes import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, path string, node int"


def plain(rows, others=()):
    """The trie as nested dictionaries, counted by walking it."""
    talks = {c: [] for c in others}
    for conv_id, turn, role, text, *_ in rows:
        if conv_id is not None:
            talks.setdefault(conv_id, []).append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = {}, {}
    for conv_id in sorted(talks):
        turns = tuple(t[2:] for t in sorted(talks[conv_id]))
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(conv_id)
        ends.setdefault(turns, []).append(conv_id)
    children = {}
    for prefix in members:
        if prefix:
            children.setdefault(prefix[:-1], []).append(prefix)

    def below(prefix):
        under = [below(c) for c in children.get(prefix, [])]
        words = len(re.findall(r"[^\x20\x09-\x0D]+", prefix[-1][1])) if prefix else 0
        return (sum(u[0] for u in under) or 1, (len(members[prefix]) - 1) * words + sum(u[1] for u in under))

    return sorted((m[0], len(p), members[p[:-1]][0] if p else None, len(m), len(children.get(p, [])), *below(p),
                   hashlib.sha256(",".join(map(str, ends.get(p, []))).encode()).hexdigest()) for p, m in members.items())


@pytest.fixture(scope="module")
def rows():
    """Made-up turns: many begin alike, some conversations are equal, one is long, and some values are missing."""
    rng = random.Random(6)
    say = lambda: rng.choice(["hello there", "yes", "no \t way", "", None, "a b c d"])
    rows = []
    for conv_id in range(300):
        start = [("user", "hello there")] * (conv_id % 3 > 0) + [("user", "a long  one")] * (conv_id % 4 > 1)
        talk = start + [(rng.choice(["user", "assistant", None]), say()) for _ in range(rng.randrange(0, 4))]
        rows += [(conv_id, turn, role, text, "x", 1) for turn, (role, text) in enumerate(talk)]
    rows += [(500, t, "user", f"line {t // 2}", None, None) for t in range(200)]
    rows += [(501, t, "user", f"line {t // 2}", None, None) for t in range(120)]
    return rows + [(502, None, "user", "hello there", None, None), (502, 0, "user", "yes", None, None),
                   (503, 0, "user", "yes", None, None), (503, 0, "user", "yes", None, None), (None, 0, "user", "lost", None, None)]


@pytest.mark.parametrize("block", [1 << 18, 60, 3])
def test_equals_a_grown_trie(spark, rows, block):
    extra = spark.createDataFrame([(600,), (601,), (3,), (None,)], "conv_id long")
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA), extra, block=block).collect()
    key = lambda r: (r[0], r[1], r[2] is not None)
    assert sorted(map(tuple, found), key=key) == sorted(plain(rows, [600, 601, 3]), key=key)


def test_few_rows(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
    one = [(7, 0, "user", "hello", None, None)]
    assert sorted(map(tuple, prefix_trie(spark.createDataFrame(one, SCHEMA)).collect()), key=lambda r: r[1]) == plain(one)
    lone = spark.createDataFrame([(7,), (5,)], "conv_id long")
    assert list(map(tuple, prefix_trie(spark.createDataFrame([], SCHEMA), lone).collect())) == plain([], [7, 5])
