"""Hard negatives equal a plain search over all pairs."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from pyspark.sql import functions as F
from seatledger.llm.negatives import hard_negatives, products, strassen
from seatledger.llm.vectors import Blocks

SCHEMA = "vec_id long, label int, embedding array<double>, rank string, v int, asked string"


def plain(rows, positives=5, negatives=10):
    """The same result one pair at a time, in whole numbers of any size."""
    held = {}
    for vec_id, label, vector, *_ in rows:
        if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            row = (label, vector)
            held[vec_id] = min(held.get(vec_id, row), row)
    whole = {i: [math.floor(256 * x) for x in vector] for i, (_, vector) in held.items()}
    score = lambda a, b: sum(x * y for x, y in zip(whole[a], whole[b]))
    out = set()
    for anchor in (i for i in held if i % 10 == 0):
        others = sorted((i for i in held if i != anchor), key=lambda i: (-score(anchor, i), i))
        same = [i for i in others if held[i][0] == held[anchor][0]][:positives]
        for positive in same:
            p = score(anchor, positive)
            found = [i for i in others if held[i][0] != held[anchor][0] and 30 * p <= 100 * score(anchor, i) <= 90 * p]
            out |= {(anchor, positive, n + 1, i, p, score(anchor, i)) for n, i in enumerate(found[:negatives])}
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    vector = lambda: [rng.choice([-0.5, 0.1, 0.25, 0.7, 1.3]) for _ in range(6)]
    rows = [(i, rng.choice([1, 1, 1, 2, 3]), vector(), "x", 1, "y") for i in range(400)]
    rows[7] = (7, None, vector(), None, None, None)
    rows[8] = (8, 1, None, None, None, None)
    rows[9] = (9, 1, [1.0, None, 0.0], None, None, None)
    rows[11] = (11, 1, [1.0, float("nan")], None, None, None)
    rows[12] = (12, 1, [], None, None, None)
    rows[20] = (20, 2, [0.3, 0.3], None, None, None)
    return rows + rows[30:34] + [(40, 3, vector(), None, None, None)]


@pytest.mark.parametrize("blocks", [Blocks(), Blocks(vectors=50, queries=7)])
def test_equals_plain_search(spark, rows, blocks):
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0, blocks=blocks).collect()
    assert len(found) == len(set(found)) > 500
    assert set(map(tuple, found)) == plain(rows)


def test_no_rows(spark, rows):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0
    alone = spark.createDataFrame([(10, 1, [1.0], "", 0, "")], SCHEMA)
    assert hard_negatives(alone, F.col("vec_id") % 10 == 0).count() == 0


def test_strassen_is_exact():
    rng = np.random.default_rng(2)
    for shape in [(1, 1, 1), (33, 70, 129), (257, 64, 90), (200, 131, 67)]:
        a, b = (rng.integers(-10**6, 10**6, size) for size in (shape[:2], shape[1:]))
        assert (strassen(a, b) == a @ b).all()


def test_scores_beyond_64_bits_stay_at_the_edge():
    a, b = np.full((1, 2), 2.0**40), np.array([[2.0**30, 1.0], [-2.0**30, -2.0**30], [1.0, 3.0]])
    assert products(a, b).tolist() == [[min(2**70 + 2**40, 2**63 - 1), -(2**63 - 1), 2**42]]
