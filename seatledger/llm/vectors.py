"""Search a set of query vectors against all vectors, block by block.

Vectors and queries are hashed into blocks of bounded size, and every pair of a
query block and a vector block is one group, searched by one task.  Each group
keeps the k best of its block; the k best of those are the result.  Any number
of vectors or queries only makes more groups, none of them larger.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Blocks:
    """Most vectors and most queries that one task holds, on average."""

    vectors: int = 8192
    queries: int = 4096


def usable(vector: Column) -> Column:
    """True for a vector that is not null and has only finite components."""
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (
        F.abs(x) < F.lit(float("inf"))))


def matrix(column: pd.Series, dtype=np.float64) -> np.ndarray:
    """The column's vectors as rows, shorter ones padded with zeros."""
    width = max((len(v) for v in column), default=0)
    if all(len(v) == width for v in column):
        return np.array(column.tolist(), dtype=dtype).reshape(len(column), width)
    out = np.zeros((len(column), width), dtype=dtype)
    for row, v in zip(out, column):
        row[:len(v)] = v
    return out


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of each row's k highest scores, ties to the smaller id."""
    return np.lexsort((ids, -scores), axis=-1)[..., :k]


def search(vectors: DataFrame, queries: DataFrame, score_type: str, k: int, blocks: Blocks,
           find: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]) -> DataFrame:
    """Each query's k best vectors by ``find``, which gets (vectors, queries) of one pair of blocks.

    Both inputs hold ``vec_id`` and the same further columns.  ``find`` returns
    ``query_id, vec_id, score`` rows with at least the k best of its block.
    """
    sizes = vectors.agg(F.count(F.lit(1)).alias("n")).crossJoin(queries.agg(F.count(F.lit(1)).alias("q"))).first()
    n, q = (max(1, -(-size // most)) for size, most in zip(sizes, (blocks.vectors, blocks.queries)))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    block = lambda count, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(count)).cast("int")
    pairs = vectors.withColumn("_v", block(n, "v")).withColumn("_q", every(q)).withColumn("_query", F.lit(False)) \
        .unionByName(queries.withColumn("_q", block(q, "q")).withColumn("_v", every(n)).withColumn(
            "_query", F.lit(True)))

    def one_pair(rows: pd.DataFrame) -> pd.DataFrame:
        asked = rows["_query"].to_numpy(dtype=bool)
        held, asking = rows[~asked].reset_index(drop=True), rows[asked].reset_index(drop=True)
        if held.empty or asking.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return find(held, asking)

    found = pairs.groupBy("_v", "_q").applyInPandas(
        one_pair, f"query_id bigint, vec_id bigint, score {score_type}")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
