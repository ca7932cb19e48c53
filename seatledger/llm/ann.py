"""Nearest neighbours by cosine from randomly rotated one-bit codes.

Every vector is scaled to length 1 and turned by one random rotation; its code
is the sign of each component, packed into bits.  The cosine between a query q
and a vector v is then estimated as ``<code, q> / <code, v>``, where
``<code, v>`` is a correction stored beside the code.  The estimate's error is at most
``spread * sqrt(1 - c^2) / (c * sqrt(d - 1))`` for nearly all rotations (c the
correction, d the dimensions).  Vectors whose upper estimate reaches the k best
lower ones are compared by their exact cosine; all others are out.

Null and zero vectors, and those holding null or non-finite components, take no
part.  Shorter vectors count as padded with zeros.  Ties go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatledger.llm.vectors import Blocks, matrix, search, usable


def rotation(width: int, seed: int) -> np.ndarray:
    """A random rotation that every task derives alike."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((width, width)))
    return q * np.sign(np.diag(r))


def unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def encode(vectors: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Packed sign bits and the correction of each row."""
    turned = unit(vectors) @ rotation(vectors.shape[1], seed)
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(axis=1) / np.sqrt(vectors.shape[1])


def build_index(vectors: DataFrame, width: int, seed: int = 11) -> DataFrame:
    """``vec_id, embedding, code, correction`` for every usable row of ``vectors``."""
    nonzero = usable(F.col("embedding")) & F.exists("embedding", lambda x: x != 0)
    whole = vectors.filter(nonzero).select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))

    def coded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                padded = np.zeros((len(rows), width))
                held = matrix(rows["embedding"])
                padded[:, :held.shape[1]] = held
                code, correction = encode(padded, seed)
                yield rows.assign(code=[c.tobytes() for c in code], correction=correction)

    return whole.mapInPandas(coded, "vec_id bigint, embedding array<double>, code binary, correction double")


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, spread: float = 3.0, seed: int = 11,
            blocks: Blocks = Blocks()) -> DataFrame:
    """For each query row, the k nearest other rows found, with their exact cosine.

    ``is_query`` marks the query rows of ``vectors``; a larger ``spread`` reranks more.
    """
    width = vectors.agg(F.max(F.size("embedding"))).first()[0] or 1
    index = build_index(vectors, max(1, width), seed)

    def find(held: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        both = matrix(pd.concat((held["embedding"], asked["embedding"])))
        both = np.pad(both, ((0, 0), (0, max(1, width) - both.shape[1])))
        own, wanted = both[:len(held)], both[len(held):]
        ids, asked_ids = held["vec_id"].to_numpy(), asked["vec_id"].to_numpy()
        bits = np.frombuffer(b"".join(held["code"]), dtype=np.uint8).reshape(len(held), -1)
        signs = np.unpackbits(bits, axis=1, count=own.shape[1]).astype(np.float32) * 2 - 1
        c = held["correction"].to_numpy()
        error = spread * np.sqrt(np.maximum(0, 1 - c * c)) / (c * np.sqrt(max(1, own.shape[1] - 1)))
        turned = unit(wanted) @ rotation(own.shape[1], seed) / np.sqrt(own.shape[1])
        found = []
        for at in range(0, len(asked), 256):
            part = slice(at, at + 256)
            guess = (turned[part].astype(np.float32) @ signs.T) / c
            guess[ids == asked_ids[part][:, None]] = -np.inf
            floor = guess - error
            worst = np.partition(floor, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(floor), -2.0)
            q, v = np.nonzero((guess + error >= worst[:, None]) & (guess > -np.inf))
            found.append(_exact(own, ids, wanted[part], asked_ids[part], q, v, k))
        return pd.concat(found)

    return search(index, index.filter(is_query), "double", k, blocks, find)


def _exact(own: np.ndarray, ids: np.ndarray, wanted: np.ndarray, asked_ids: np.ndarray, q: np.ndarray,
           v: np.ndarray, k: int) -> pd.DataFrame:
    """The k best of the surviving pairs (q, v) by exact cosine, for each query."""
    lengths, asked = np.sqrt((own * own).sum(axis=1)), np.sqrt((wanted * wanted).sum(axis=1))
    score = np.concatenate([np.zeros(0), *(
        (own[v[i:i + 65536]] * wanted[q[i:i + 65536]]).sum(axis=1) for i in range(0, len(v), 65536))])
    score /= lengths[v] * asked[q]
    order = np.lexsort((ids[v], -score, q))
    q, v, score = q[order], v[order], score[order]
    place = np.arange(len(q)) - np.searchsorted(q, q)
    keep = place < k
    return pd.DataFrame({"query_id": asked_ids[q[keep]], "vec_id": ids[v[keep]], "score": score[keep]})
