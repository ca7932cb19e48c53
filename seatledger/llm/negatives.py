"""Hard negatives: for each anchor and positive, the best vectors of another label within a window of scores.

Scores are inner products of integer vectors, so they are exact and rank alike everywhere.
Anchors and candidates are dealt into blocks, and each pair of blocks is one tile of the product
of both matrices.  Strassen's method multiplies a tile with seven products of half the size
in place of eight, down to small ones.  Additions of integers lose nothing, and those that
leave 64 bits come back into range with the last one.

A tile hands on only what can still be among the best: ``positives`` rows of the anchor's label, and
``negatives`` rows of other labels for each window.  Such short lists merge in any order, first within a task and then
across tasks.  The window of a negative depends on its positive's score, so tiles are multiplied twice.

Rows with a null label or vector, or with a null or non-finite component, take no part.  Rows that share
a ``vec_id`` count once, with the smallest label and vector.  Shorter vectors count as padded
with zeros.  Ties go to the smaller ``vec_id``.  A score beyond 64 bits counts as the nearest number within.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatledger.llm.vectors import Blocks, usable
from seatledger.session import materialize

#: Products with a side of at most this length are multiplied directly.
LEAF = 32
#: So many anchors of a tile are multiplied at once.
STRIPE = 256
MOST = np.iinfo(np.int64).max


def _even(x: np.ndarray) -> np.ndarray:
    return np.pad(x, [(0, side % 2) for side in x.shape]) if any(side % 2 for side in x.shape) else x


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two int64 matrices; odd sides are padded with zeros."""
    rows, columns = a.shape[0], b.shape[1]
    if min(*a.shape, columns) <= LEAF:
        return a @ b
    a, b = _even(a), _even(b)
    i, k, j = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :k], a[:i, k:], a[i:, :k], a[i:, k:]
    b11, b12, b21, b22 = b[:k, :j], b[:k, j:], b[k:, :j], b[k:, j:]
    out = np.empty((2 * i, 2 * j), dtype=np.int64)
    both = strassen(a11 + a22, b11 + b22)
    out[:i, :j], out[i:, j:] = both, both
    lower = strassen(a21 + a22, b11)
    out[i:, :j] = lower
    out[i:, j:] -= lower
    right = strassen(a11, b12 - b22)
    out[:i, j:] = right
    out[i:, j:] += right
    left = strassen(a22, b21 - b11)
    out[:i, :j] += left
    out[i:, :j] += left
    upper = strassen(a11 + a12, b22)
    out[:i, :j] -= upper
    out[:i, j:] += upper
    out[i:, j:] += strassen(a21 - a11, b11 + b12)
    out[:i, :j] += strassen(a12 - a22, b21 + b22)
    return out[:rows, :columns]


def products(asked: np.ndarray, held: np.ndarray) -> np.ndarray:
    """All inner products of the rows of two matrices of whole doubles, as int64."""
    most = lambda x: int(np.abs(x).max(initial=0))
    if most(asked) * most(held) * asked.shape[1] <= MOST:
        return strassen(asked.astype(np.int64), held.astype(np.int64).T)
    whole = np.vectorize(int, otypes=[object])
    return np.clip(whole(asked) @ whole(held).T, -MOST, MOST).astype(np.int64)


def leaders(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each row's ``k`` highest allowed scores; of equal ones, the first columns."""
    if scores.shape[1] > k:
        open_to = np.where(allowed, scores, -MOST - 1)
        allowed = allowed & (scores >= np.partition(open_to, -k, axis=1)[:, -k, None])
    row, column = np.nonzero(allowed)
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    ahead = np.arange(len(row)) - np.searchsorted(row, row)
    return row[ahead < k], column[ahead < k]


def _matrix(column: pa.ChunkedArray, width: int, scale: int) -> np.ndarray:
    """Vectors as rows of whole numbers, shorter ones padded with zeros."""
    sizes = pc.list_value_length(column).to_numpy()
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = np.floor(
        pc.list_flatten(column).to_numpy().astype(np.float64) * scale)
    return out


def _stripes(tile: pa.Table, scale: int):
    """Some anchors of a tile at a time, all its candidates by vec_id, and their products."""
    asked, held = tile.filter(tile["asked"]), tile.filter(pc.invert(tile["asked"])).sort_by("vec_id")
    width = pc.max(pc.list_value_length(tile["embedding"])).as_py()
    candidates = _matrix(held["embedding"], width, scale)
    for start in range(0, asked.num_rows if held.num_rows else 0, STRIPE):
        part = asked.slice(start, STRIPE)
        yield part, held, products(_matrix(part["embedding"], width, scale), candidates)


def _tiles(rows: DataFrame, anchors: DataFrame, blocks: Blocks) -> DataFrame:
    """Every row once for each block of anchors (``q``), every anchor once for each block of rows (``v``)."""
    n, q = (max(1, -(-side.count() // most)) for side, most in ((rows, blocks.vectors), (anchors, blocks.queries)))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    block = lambda count, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(count)).cast("int")
    held = rows.withColumns({"asked": F.lit(False), "v": block(n, "v")}).withColumn("q", every(q))
    asking = anchors.withColumns({"asked": F.lit(True), "q": block(q, "q")}).withColumn("v", every(n))
    return held.unionByName(asking, allowMissingColumns=True)


def _merged(found: DataFrame, keys: list[str], other: str, k: int) -> DataFrame:
    """The ``k`` best of the short lists from all tiles, numbered by ``rank``."""
    ranked = Window.partitionBy(*keys).orderBy(F.desc("score"), other)
    return found.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   window: tuple[int, int] = (30, 90), scale: int = 256,
                   blocks: Blocks = Blocks(vectors=16384, queries=2048)) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``, whose components count as ``floor(scale * x)``.
    An anchor's positives are the ``positives`` other rows of its label with the highest scores.  For each, the
    ``negatives`` best rows of other labels follow whose score is from ``window[0]`` to ``window[1]`` per cent of the positive's.
    """
    low, high = window
    usable_rows = vectors.filter(usable(F.col("embedding")) & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    rows = materialize(usable_rows.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row"))
                       .select("vec_id", "row.label", "row.embedding"))
    anchors = rows.filter(is_anchor)

    def near(tile: pa.Table) -> pa.Table:
        found = [(np.zeros(0, dtype=np.int64),) * 3]
        for part, held, scores in _stripes(tile, scale):
            ids, own = held["vec_id"].to_numpy(), part["vec_id"].to_numpy()
            row, column = leaders(scores, own[:, None] != ids, positives)
            found.append((own[row], ids[column], scores[row, column]))
        return pa.table(dict(zip(("anchor_id", "positive_id", "score"), map(np.concatenate, zip(*found)))))

    close = _merged(_tiles(rows, anchors, blocks).groupBy("label", "v", "q").applyInArrow(
        near, "anchor_id bigint, positive_id bigint, score bigint"), ["anchor_id"], "positive_id", positives)
    wanted = materialize(close.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.sort_array(F.collect_list(F.struct("rank", "positive_id", "score"))).alias("positives")))

    def within(tile: pa.Table) -> pa.Table:
        found = [(np.zeros(0, dtype=np.int64),) * 5]
        for part, held, scores in _stripes(tile, scale):
            ids, own, goals = held["vec_id"].to_numpy(), part["vec_id"].to_numpy(), part["positives"].to_pylist()
            labels = pc.unique(held["label"])
            other = pc.fill_null(pc.index_in(part["label"], value_set=labels), -1).to_numpy()[:, None] != pc.index_in(
                held["label"], value_set=labels).to_numpy()
            for i in range(positives):
                some = np.array([n for n, goal in enumerate(goals) if len(goal) > i], dtype=np.int64)
                goal = [goals[n][i] for n in some]
                least = np.array([-(-low * g["score"] // 100) for g in goal], dtype=np.int64)[:, None]
                most = np.array([high * g["score"] // 100 for g in goal], dtype=np.int64)[:, None]
                mine = scores[some]
                row, column = leaders(mine, other[some] & (mine >= least) & (mine <= most), negatives)
                found.append((own[some][row], np.array([g["positive_id"] for g in goal], dtype=np.int64)[row],
                              np.array([g["score"] for g in goal], dtype=np.int64)[row], ids[column], mine[row, column]))
        names = ("anchor_id", "positive_id", "positive_score", "negative_id", "score")
        return pa.table(dict(zip(names, map(np.concatenate, zip(*found)))))

    found = _tiles(rows, anchors.join(wanted, "vec_id"), blocks).groupBy("v", "q").applyInArrow(
        within, "anchor_id bigint, positive_id bigint, positive_score bigint, negative_id bigint, score bigint")
    return _merged(found, ["anchor_id", "positive_id"], "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", F.col("score").alias("negative_score"))
