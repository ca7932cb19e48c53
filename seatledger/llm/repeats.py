"""Remove byte strings that an earlier document already has.

A byte goes if it is covered by a string of ``LENGTH`` bytes that also starts in a
document with a smaller ``doc_id``.  What repeats is judged on the input, not on
what other removals leave, and never across the end of a document.

Each string of that length has a key: the smallest hash among the short strings
in it.  Equal strings have equal keys, and neighbours mostly share theirs, so the
text falls into runs of strings with one key.  Runs whose key occurs in one
document only are done with.  The others meet in their key's bucket, where a suffix
array of the distinct runs puts equal beginnings next to each other; common
prefixes of full length are repeats.

Null texts are empty.  Texts shorter than ``LENGTH`` lose nothing.  Repeated rows
of one doc_id do not count as earlier than each other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from seatledger.llm.recurring import KEY_BITS, among, by_bucket, gathered, in_blocks, ordered, recurring_keys
from seatledger.llm.suffixes import common_prefixes, suffix_order, words

LENGTH = 50
SHORT = 16
SLICE = 1 << 20


def window_keys(text: np.ndarray) -> np.ndarray:
    """The key of the string of ``LENGTH`` bytes at each position."""
    word = words(text, "<u8")
    low = word[:-8] * np.uint64(0x9E3779B97F4A7C15) + word[8:] * np.uint64(0xC2B2AE3D27D4EB4F)
    low ^= low >> np.uint64(29)
    low *= np.uint64(0xBF58476D1CE4E5B9)
    low >>= np.uint64(64 - KEY_BITS)
    span, width = 1, LENGTH - SHORT + 1
    while span * 2 <= width:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    return np.minimum(low[:len(low) - width + span], low[width - span:])


def runs(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of strings with one key: document index, first and last string's start, key."""
    found = []
    for index, text in enumerate(texts):
        data = np.frombuffer(text, dtype=np.uint8)
        for at in range(0, len(text) - LENGTH + 1, SLICE):
            keys = window_keys(data[at:at + SLICE + LENGTH - 1])
            first = np.append(0, np.flatnonzero(keys[1:] != keys[:-1]) + 1)
            # Smallest hashes are small numbers: spread them again, or they would fill one bucket.
            spread = keys[first] * np.uint64(0x9E3779B97F4B) & np.uint64((1 << KEY_BITS) - 1)
            found.append((np.full(len(first), index), first + at, np.append(first[1:], len(keys)) - 1 + at, spread))
    if not found:
        none = np.zeros(0, dtype=np.int64)
        return none, none, none, none.astype(np.uint64)
    return tuple(np.concatenate(part) for part in zip(*found))


def keys_by_document(ids: np.ndarray, texts: list[bytes]) -> list[np.ndarray]:
    """The distinct keys of each doc_id."""
    owner, _, _, keys = runs(texts)
    edges = np.searchsorted(ids[owner], np.unique(ids))
    return [np.unique(part) for part in np.split(keys, edges[1:])]


def repeated(pieces: list[bytes], owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranges of the strings that also lie in a piece with a smaller owner: piece, and first and last start in it."""
    sizes = np.array([len(p) for p in pieces])
    starts = np.cumsum(sizes) - sizes
    text = np.frombuffer(b"".join(pieces) + bytes(LENGTH + 8), dtype=np.uint8)
    inside = np.zeros(len(text) + 1, dtype=np.int8)
    np.add.at(inside, starts, 1)
    np.add.at(inside, starts + sizes - LENGTH + 1, -1)
    order = suffix_order(text, np.cumsum(inside[:-1], dtype=np.int8) > 0, LENGTH)
    owner = owners[np.searchsorted(starts, order, side="right") - 1]
    first = np.flatnonzero(~common_prefixes(text, order, LENGTH))
    least = np.repeat(np.minimum.reduceat(owner, first), np.diff(np.append(first, len(order))))
    mask = np.zeros(len(text), dtype=bool)
    mask[order[least < owner]] = True
    # Pieces end with LENGTH - 1 positions where no string starts, so no range crosses their borders.
    found = ranges(mask)
    piece = np.searchsorted(starts, found[:, 0], side="right") - 1
    return piece, found - starts[piece, None]


def ranges(mask: np.ndarray) -> np.ndarray:
    """First and last position of each run of True, as rows."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], mask, [False])).astype(np.int8)))
    return edges.reshape(-1, 2) - (0, 1)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every document; ``kept`` holds the bytes that stay."""
    texts, blocks = in_blocks(docs)
    recurring = recurring_keys(texts, blocks, keys_by_document)

    def candidates(block: pa.Table, keys: pa.Table) -> pa.Table:
        """Runs with recurring keys, for their buckets: distinct pieces, and where each occurs."""
        rows = {name: [] for name in candidate_schema.names}
        if block.num_rows and keys.num_rows:
            ids, data = ordered(block)
            owner, first, last, key = runs(data)
            hit = np.flatnonzero(among(key, gathered(keys)))
            hit = hit[np.argsort(key[hit], kind="stable")]
            edges, present = by_bucket(key[hit], blocks)
            for bucket, a, b in zip(present.tolist(), edges, edges[1:]):
                part, known = hit[a:b], {}
                piece = [known.setdefault(data[i][s:e + LENGTH], len(known)) for i, s, e in zip(
                    owner[part].tolist(), first[part].tolist(), last[part].tolist())]
                places = np.stack((piece, owner[part], first[part]), axis=1)
                for name, value in zip(rows, (
                        bucket, block["block"][0].as_py(), b"".join(known), np.array([len(k) for k in known], "<i4").tobytes(),
                        places.astype("<i4").tobytes(), ids[owner[part]].tobytes())):
                    rows[name].append(value)
        return pa.table(rows, schema=candidate_schema)

    def compared(bucket: pa.Table) -> pa.Table:
        """Ranges of repeated strings in each block's documents: index, first and last start."""
        known: dict[bytes, int] = {}
        held = []
        for text, sizes, places, ids in zip(*(bucket[c].to_pylist() for c in ("pieces", "sizes", "places", "ids"))):
            edges = np.cumsum(np.append(0, np.frombuffer(sizes, "<i4"))).tolist()
            own = np.array([known.setdefault(text[a:b], len(known)) for a, b in zip(edges, edges[1:])])
            piece, index, start = np.frombuffer(places, "<i4").reshape(-1, 3).T
            held.append((own[piece], index, np.frombuffer(ids, "<i8"), start))
        pieces = list(known)
        owners = np.full(len(pieces), np.iinfo(np.int64).max)
        for own, _, ids, _ in held:
            np.minimum.at(owners, own, ids)
        within, found = repeated(pieces, owners)
        edges = np.searchsorted(within, np.arange(len(pieces) + 1))
        spans = np.array([len(p) - LENGTH for p in pieces])
        out = []
        for block, (own, index, ids, start) in zip(bucket["block"].to_pylist(), held):
            # A later document loses all of a piece; the owner what an even earlier one has in another piece.
            later = ids > owners[own]
            whole = np.stack((index, start, start + spans[own]), axis=1)[later]
            own, index, start = own[~later], index[~later], start[~later]
            counts = edges[own + 1] - edges[own]
            which = np.repeat(edges[own] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            part = np.column_stack((np.repeat(index, counts), found[which] + np.repeat(start, counts)[:, None]))
            out.append({"block": block, "ranges": np.concatenate((whole, part)).astype("<i4").tobytes()})
        return pa.Table.from_pylist(out, schema=pa.schema([("block", pa.int32()), ("ranges", pa.binary())]))

    def cleaned(block: pa.Table, found: pa.Table) -> pa.Table:
        rows = {name: [] for name in ("doc_id", "n_bytes", "n_removed", "n_spans", "kept")}
        if block.num_rows:
            ids, data = ordered(block)
            gone = np.frombuffer(b"".join(found["ranges"].to_pylist()), dtype="<i4").reshape(-1, 3)
            gone = gone[np.argsort(gone[:, 0], kind="stable")]
            edges = np.searchsorted(gone[:, 0], np.arange(len(ids) + 1))
            for i, text in enumerate(data):
                cover = np.zeros(len(text) + 1, dtype=np.int32)
                np.add.at(cover, gone[edges[i]:edges[i + 1], 1], 1)
                np.add.at(cover, gone[edges[i]:edges[i + 1], 2] + LENGTH, -1)
                mask = np.cumsum(cover[:-1]) > 0
                kept = np.frombuffer(text, dtype=np.uint8)[~mask].tobytes() if mask.any() else text
                for name, value in (("doc_id", int(ids[i])), ("n_bytes", len(text)), ("n_removed", len(text) - len(kept)),
                                    ("n_spans", len(ranges(mask))), ("kept", kept)):
                    rows[name].append(value)
        return pa.table(rows, schema=cleaned_schema)

    candidate_schema = pa.schema([("bucket", pa.int64()), ("block", pa.int32()), ("pieces", pa.binary()),
                                  ("sizes", pa.binary()), ("places", pa.binary()), ("ids", pa.binary())])
    cleaned_schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()),
                                ("n_spans", pa.int64()), ("kept", pa.binary())])
    found = (
        texts.groupBy("block").cogroup(recurring.groupBy("block")).applyInArrow(
            candidates, "bucket bigint, block int, pieces binary, sizes binary, places binary, ids binary")
        .groupBy("bucket").applyInArrow(compared, "block int, ranges binary")
    )
    return texts.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(
        cleaned, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")

