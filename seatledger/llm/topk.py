"""Exact top-k search by inner product, with cover trees over queries and vectors.

Vectors are quantized to integers first, so scores are exact and rank alike on
every machine.  In each block both sides are indexed by a cover tree: a node is
a point with a radius that covers everything below it, and its children are
points further apart than their own reach.  A group of queries with centre q and radius r can
score at most ``<q,p> + r|p| + s|q| + rs`` with anything below a node with
centre p and radius s; where that is less than the worst kth score the group
has so far, the pair is dropped with all that hangs below it.

Null vectors and vectors holding null or non-finite components take no part.
Shorter vectors count as padded with zeros.  Ties go to the smaller vec_id.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatledger.llm.vectors import Blocks, best, matrix, search, usable

SHRINK = 0.6
#: Integers up to this size are exact as doubles, so sums of their products may use them.
EXACT = float(1 << 53)


@dataclass
class CoverTree:
    """Nodes in arrays: the point at the centre, the covering radius, and the nodes below.

    A node's own point is a child too (with a smaller radius); ``fresh`` is
    False there, so that every point is scored once.
    """

    point: np.ndarray
    radius: np.ndarray
    fresh: np.ndarray
    first: np.ndarray
    count: np.ndarray


def _children(points: np.ndarray, members: np.ndarray, reach: float) -> list[np.ndarray]:
    """Split members into groups around centres more than ``reach`` apart; each group starts with its centre."""
    groups = []
    while len(members):
        tried = members[:64]
        gaps = np.sqrt(np.maximum(0, _distances(points[tried], points[members])))
        taken = np.zeros(len(members), dtype=bool)
        for i, row in enumerate(gaps):
            if not taken[i]:
                near = (row <= reach) & ~taken
                near[i] = False
                groups.append(np.concatenate((members[i:i + 1], members[near])))
                taken |= near
                taken[i] = True
        members = members[~taken]
    return groups


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * a).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b * b).sum(axis=1)


def build(points: np.ndarray) -> CoverTree:
    """Index all rows of ``points`` (doubles), level by level."""
    point, radius, fresh, first, count = [0], [0.0], [True], [0], [0]
    level = [(0, np.arange(len(points)))]
    while level:
        below = []
        for node, members in level:
            gaps = np.sqrt(((points[members] - points[members[0]]) ** 2).sum(axis=1))
            radius[node] = float(gaps.max())
            if len(members) == 1:
                continue
            same = gaps == 0
            groups = [members] if radius[node] == 0 else _children(points, members, radius[node] * SHRINK)
            if len(groups) == 1:
                # Nothing to tell apart, or all within reach of the centre: end with single points.
                groups = np.split(members, len(members)) if same.all() else [members[same], *np.split(
                    members[~same], int((~same).sum()))]
            first[node], count[node] = len(point), len(groups)
            for group in groups:
                child = len(point)
                point.append(int(group[0]))
                radius.append(0.0)
                fresh.append(group[0] != members[0])
                first.append(0)
                count.append(0)
                if len(group) > 1:
                    below.append((child, group))
        level = below
    return CoverTree(*map(np.array, (point, radius, fresh, first, count)))


def _below(tree: CoverTree, nodes: np.ndarray) -> np.ndarray:
    """All children of the nodes."""
    sizes = tree.count[nodes]
    starts = np.repeat(tree.first[nodes] - np.cumsum(sizes) + sizes, sizes)
    return starts + np.arange(sizes.sum())


def query_groups(tree: CoverTree, most: int) -> list[tuple[int, np.ndarray]]:
    """Cut the query tree into subtrees of at most ``most`` points: (node, its points)."""
    groups, stack = [], [0]
    while stack:
        node = stack.pop()
        level, members = np.array([node]), [tree.point[node:node + 1]]
        while len(level := _below(tree, level)):
            members.append(tree.point[level[tree.fresh[level]]])
        points = np.concatenate(members)
        if len(points) <= most or not tree.count[node] or tree.radius[node] == 0:
            groups += [(node, part) for part in np.array_split(points, -(-len(points) // most))]
        else:
            stack.extend(range(tree.first[node], tree.first[node] + tree.count[node]))
    return groups


def dual_search(held: np.ndarray, held_ids: np.ndarray, asked: np.ndarray, asked_ids: np.ndarray, k: int,
                group: int = 32) -> pd.DataFrame:
    """The k best of ``held`` for every row of ``asked`` (both integers), leaving out equal ids."""
    reals, wanted = held.astype(np.float64), asked.astype(np.float64)
    exact = np.abs(reals).max(initial=0) * np.abs(wanted).max(initial=0) * max(1, held.shape[1]) < EXACT
    tree, asking = build(reals), build(wanted)
    norms, found = np.sqrt((reals ** 2).sum(axis=1)), []
    for node, members in query_groups(asking, group):
        centre, reach = wanted[asking.point[node]], asking.radius[node]
        length = np.sqrt((centre ** 2).sum())
        ids = np.zeros((len(members), 0), dtype=np.int64)
        scores = np.zeros((len(members), 0), dtype=np.float64 if exact else np.int64)
        nodes = np.array([0])
        while len(nodes):
            new = tree.point[nodes[tree.fresh[nodes]]]
            if len(new):
                score = wanted[members] @ reals[new].T if exact else asked[members] @ held[new].T
                ids = np.concatenate((ids, np.broadcast_to(held_ids[new], score.shape)), axis=1)
                # A query's own row sorts behind everything and is dropped at the end.
                own = held_ids[new] == asked_ids[members][:, None]
                scores = np.concatenate((scores, np.where(own, -np.inf if exact else -np.iinfo(np.int64).max, score)), axis=1)
                order = best(ids, scores, k)
                ids, scores = np.take_along_axis(ids, order, 1), np.take_along_axis(scores, order, 1)
            nodes = nodes[tree.count[nodes] > 0]
            if scores.shape[1] == k:
                p, s = tree.point[nodes], tree.radius[nodes]
                most = reals[p] @ centre + reach * norms[p] + s * length + reach * s
                nodes = nodes[most * (1 + 1e-12 * np.sign(most)) + 1 >= scores[:, -1].min()]
            nodes = _below(tree, nodes)
        real = ids != asked_ids[members][:, None]
        found.append(pd.DataFrame({"query_id": np.broadcast_to(asked_ids[members][:, None], ids.shape)[real],
                                   "vec_id": ids[real], "score": scores[real].astype(np.int64)}))
    return pd.concat(found)


def quantized(vector: Column, scale: int = 1024) -> Column:
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def top_products(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024,
                 blocks: Blocks = Blocks()) -> DataFrame:
    """For each query row, the k other rows of highest integer inner product.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` marks the query rows.
    """
    whole = vectors.filter(usable(F.col("embedding"))).select(
        "vec_id", quantized(F.col("embedding"), scale).alias("vector"))

    def find(held: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        both = matrix(pd.concat((held["vector"], asked["vector"])), np.int64)
        return dual_search(both[:len(held)], held["vec_id"].to_numpy(), both[len(held):],
                           asked["vec_id"].to_numpy(), k)

    return search(whole, whole.filter(is_query), "bigint", k, blocks, find)
