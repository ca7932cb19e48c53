"""Arrow batches cut by the size of their texts, so that a task's memory follows bytes, not rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def cut(batches: Iterable[pa.RecordBatch], column: str, most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with about ``most_bytes`` in ``column`` each, one row at least."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes, dtype=np.int64) // most_bytes
        edges = [0, *(np.flatnonzero(np.diff(group)) + 1), len(sizes)] if len(sizes) else [0]
        for start, end in zip(edges, edges[1:]):
            yield batch.slice(start, end - start)


def int_lists(parts: list[bytes]) -> pa.ListArray:
    """One list of 32-bit integers for each byte string of them."""
    offsets = np.concatenate(([0], np.cumsum([len(p) // 4 for p in parts], dtype=np.int64))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(parts), dtype=np.int32)))
