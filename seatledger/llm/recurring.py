"""Find keys that occur in more than one document, and hand them back to where they occur.

Looking for repeated content needs to know which of a corpus' billions of keys (hashes
of word runs or byte strings) occur again elsewhere.  Shuffling a row for each
key would cost many times the corpus.  Here documents are dealt to blocks of
bounded size, and a block sends each of its distinct keys once, packed into six
bytes, to the key's bucket.  A bucket answers every block with those of its keys
that occur in another document too.  The blocks' texts are shuffled once; all
later steps read the same shuffle.

A key that a third of all documents share is sent once by each block, so it is no
larger than any other.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY_BITS, KEY_BYTES = 48, 6


def pack(keys: np.ndarray) -> bytes:
    """Sorted keys below 2^48 in six bytes each: all lowest bytes first, all highest last.

    Neighbours share their high bytes, so Spark's compression takes most of these away.
    """
    return keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES].T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // KEY_BYTES, 8), dtype=np.uint8)
    out[:, :KEY_BYTES] = np.frombuffer(data, dtype=np.uint8).reshape(KEY_BYTES, -1).T
    return out.view("<u8").ravel()


def by_bucket(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Edges of each bucket's part of the sorted keys, and the buckets that have one."""
    edges = np.searchsorted(keys, (np.arange(buckets + 1, dtype=np.uint64) << np.uint64(KEY_BITS)) // np.uint64(buckets)) \
        if buckets < 1 << 15 else None
    if edges is None:
        bucket = (keys >> np.uint64(16)) * np.uint64(buckets) >> np.uint64(KEY_BITS - 16)
        present, first = np.unique(bucket, return_index=True)
        return np.append(first, len(keys)), present.astype(np.int64)
    present = np.flatnonzero(np.diff(edges))
    return np.append(edges[present], len(keys)), present


def in_blocks(docs: DataFrame, block_bytes: int = 4 << 20) -> tuple[DataFrame, int]:
    """``doc_id, text, block`` with about ``block_bytes`` of text in each block, and the number of blocks."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-total // block_bytes))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int")), blocks


def ordered(block: pa.Table) -> tuple[np.ndarray, list[bytes]]:
    """A block's ids and texts in an order that does not depend on how its rows arrived."""
    rows = sorted(zip(block["doc_id"].to_pylist(), block["text"].cast(pa.binary()).to_pylist()),
                  key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    return np.array([r[0] if r[0] is not None else -1 << 63 for r in rows], dtype=np.int64), [r[1] for r in rows]


def recurring_keys(texts: DataFrame, buckets: int,
                   keys_of: Callable[[np.ndarray, list[bytes]], list[np.ndarray]]) -> DataFrame:
    """``block, keys, spread``: for each block, packed parts of its keys that another document has too.

    ``spread`` has a byte for each key, the binary logarithm of how many documents have it,
    where a block counts as two at most.  It is the same in every block.

    ``keys_of`` gets a block's ids and texts and returns arrays of keys, each
    without repeats and from one document or several of equal id.
    """

    def sent(block: pa.Table) -> pa.Table:
        every = np.sort(np.concatenate([np.zeros(0, dtype=np.uint64), *keys_of(*ordered(block))]))
        # Twice is enough to show that a key recurs inside the block.
        third = np.zeros(len(every), dtype=bool)
        third[2:] = every[2:] == every[:-2]
        every = every[~third]
        edges, present = by_bucket(every, buckets)
        number = block["block"][0].as_py()
        return pa.table({"bucket": pa.array(present, pa.int64()), "block": pa.array([number] * len(present), pa.int32()),
                         "keys": pa.array([pack(every[a:b]) for a, b in zip(edges, edges[1:])], pa.binary())})

    def answered(bucket: pa.Table) -> pa.Table:
        parts = [unpack(k) for k in bucket["keys"].to_pylist()]
        every = np.sort(np.concatenate(parts))
        again, times = np.unique(every, return_counts=True)
        again, times = again[times > 1], times[times > 1]
        spread = np.log2(times).astype(np.uint8)
        found = [np.unique(p[among(p, again)]) for p in parts]
        return pa.table({"block": bucket["block"], "keys": pa.array([pack(f) for f in found], pa.binary()),
                         "spread": pa.array([spread[np.searchsorted(again, f)].tobytes() for f in found], pa.binary())})

    return (texts.groupBy("block").applyInArrow(sent, "bucket bigint, block int, keys binary")
            .groupBy("bucket").applyInArrow(answered, "block int, keys binary, spread binary"))


def gathered(keys: pa.Table) -> np.ndarray:
    """The sorted keys of all parts a block got back."""
    return gathered_spread(keys)[0]


def gathered_spread(keys: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The sorted keys of all parts a block got back, and the spread of each."""
    every = np.concatenate([np.zeros(0, dtype=np.uint64), *map(unpack, keys["keys"].to_pylist())])
    order = np.argsort(every)
    return every[order], np.frombuffer(b"".join(keys["spread"].to_pylist()), dtype=np.uint8)[order]


def among(keys: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which of the keys are in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(keys), dtype=bool)
    return known[np.minimum(np.searchsorted(known, keys), len(known) - 1)] == keys
