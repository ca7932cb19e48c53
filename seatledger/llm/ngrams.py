"""Link documents whose word n-grams have a high Jaccard similarity.

A document's set holds its distinct runs of five words.  Two documents link when
their sets share at least ``SHARE`` per cent of their union, and linked documents
form a component.

1. A document can only have a partner if that share of its own n-grams occurs
   elsewhere, which :mod:`seatledger.llm.recurring` finds for all n-grams at once.
   Equal sets count as one from here on.
2. Two linked sets share one of their rarest n-grams, in an order that is the same for
   all sets, so a component of sets that share such an n-gram holds every partner of its
   members.  Passages that many documents quote are common and join nothing.
3. Within a bin of such components, n-grams are hashed into groups and a set becomes
   the point of its group counts.  An R-tree over these points bounds the overlap
   of a set with a whole node by the summed minima of the coordinates.  All pairs that
   survive the bound are verified by their exact intersection, so links are counted too.

Components larger than a bin are cut into tiles, and every tile and every pair of
tiles is joined by a task of its own.  N-grams are compared by 48-bit hashes, of which
two sets of a thousand n-grams share a wrong one in one of 300 million cases.

Documents without words have empty sets and link with nothing; with fewer than
five words, the whole sequence is the only n-gram.  Null ids and repeated rows of
one id are kept.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatledger.llm.recurring import KEY_BITS, gathered_spread, in_blocks, pack, recurring_keys, unpack
from seatledger.operators.components import components
from seatledger.session import materialize

WORDS = 5
SHARE = 75
GROUPS = 32
FANOUT = 16
BIN = 4096
#: About so many n-grams are compared with a set at once.
MOST_COMPARED = 1 << 21

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
_rng = np.random.default_rng(5)
#: A random number for each byte, equal for a letter A-Z and its lower case.
BYTE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BYTE[65:91] = BYTE[97:123]
ROOT, STEP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD1342543DE82EF95)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: bytes) -> np.ndarray:
    """A hash of each word, A-Z as a-z."""
    data = np.frombuffer(text, dtype=np.uint8)
    inside = np.concatenate(([False], ~SPACE[data], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, stops = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    # Each byte counts by its place in its word, so equal words have equal sums.
    place = np.arange(len(data)) - np.repeat(np.append(0, starts), np.diff(np.concatenate(([0], starts, [len(data)]))))
    value = mixed(BYTE[data] + place.astype(np.uint64) * ROOT)
    value[SPACE[data]] = 0
    return mixed(np.add.reduceat(value, starts) + (stops - starts).astype(np.uint64))


def shingles(text: bytes) -> np.ndarray:
    """The sorted distinct hashes of the text's n-grams."""
    words = word_hashes(text)
    size = min(WORDS, len(words))
    if not size:
        return words
    total = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for i in range(size):
        total = total * STEP + words[i:len(words) - size + 1 + i]
    return np.unique(mixed(total))


def keys_by_document(ids: np.ndarray, texts: list[bytes]) -> list[np.ndarray]:
    return [np.unique(shingles(t) >> np.uint64(64 - KEY_BITS)) for t in texts]


def rarest(own: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """The hashes of a set of which every partner must have at least one.

    A partner has ``SHARE`` per cent of the set, so it can't miss all of the others.  Both
    sets take them by spread and then by hash; hashes that no other document has are left out.
    """
    first = np.argsort(spread, kind="stable")[:len(own) - -(-SHARE * len(own) // 100) + 1]
    return own[first[spread[first] > 0]]


def shingle_sets(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, digest, hashes, rare``: the last three only where a partner is possible.

    ``digest`` names the set; ``hashes`` and its :func:`rarest` are stored once for each digest and block,
    with the smallest doc_id there.
    """
    texts, blocks = in_blocks(docs)
    recurring = recurring_keys(texts, blocks, keys_by_document)

    def sets(block: pa.Table, keys: pa.Table) -> pa.Table:
        out, seen = {"doc_id": [], "n_shingles": [], "digest": [], "hashes": [], "rare": []}, set()
        known, known_spread = gathered_spread(keys)
        known, known_spread = np.append(known, ~np.uint64(0)), np.append(known_spread, np.uint8(0))
        block = block.sort_by("doc_id")
        for doc_id, text in zip(block["doc_id"].to_pylist(), block["text"].cast(pa.binary()).to_pylist()):
            own = shingles(text)
            key = own >> np.uint64(64 - KEY_BITS)
            at = np.searchsorted(known, key)
            spread = np.where(known[at] == key, known_spread[at], 0)
            digest = hashes = rare = None
            if len(own) and 100 * np.count_nonzero(spread) >= SHARE * len(own):
                digest = hashlib.blake2b(own.tobytes(), digest_size=16).digest()
                if digest not in seen and doc_id is not None:
                    seen.add(digest)
                    hashes, rare = pack(key), rarest(own, spread).tobytes()
            for name, value in zip(out, (doc_id, len(own), digest, hashes, rare)):
                out[name].append(value)
        return pa.table(out, schema=pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("digest", pa.binary()),
                                               ("hashes", pa.binary()), ("rare", pa.binary())]))

    return texts.groupBy("block").cogroup(recurring.groupBy("block")).applyInArrow(
        sets, "doc_id bigint, n_shingles bigint, digest binary, hashes binary, rare binary")


def rare_keys(sets: DataFrame) -> DataFrame:
    """``node, key``: a row for each of a set's rarest hashes."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(data, dtype=np.int64) for data in batch["rare"].to_pylist()]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(
                    batch["node"].to_numpy(), [len(f) for f in found])), pa.array(np.concatenate(found))], ["node", "key"])

    return sets.select("node", "rare").mapInArrow(listed, "node bigint, key bigint")


class CountTree:
    """An R-tree over group counts: each node keeps the largest coordinates and smallest size below it."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        self.levels = [(points, sizes)]
        while len(self.levels[-1][0]) > FANOUT:
            top, least = self.levels[-1]
            cuts = np.arange(0, len(top), FANOUT)
            self.levels.append((np.maximum.reduceat(top, cuts), np.minimum.reduceat(least, cuts)))

    def search(self, point: np.ndarray, size: int) -> np.ndarray:
        """Positions of all points that may share ``SHARE`` per cent of their union with this one."""
        nodes = np.arange(len(self.levels[-1][0]))
        for depth in range(len(self.levels) - 1, -1, -1):
            top, least = self.levels[depth]
            # |a & b| >= s |a | b| is the same as (100 + s) |a & b| >= s (|a| + |b|).
            overlap = np.minimum(top[nodes], point).sum(axis=1, dtype=np.int64)
            nodes = nodes[(100 + SHARE) * overlap >= SHARE * (size + least[nodes])]
            if depth:
                nodes = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                nodes = nodes[nodes < len(self.levels[depth - 1][0])]
        return nodes


def linked(sets: list[np.ndarray], documents: np.ndarray, tiles: np.ndarray, across: bool) -> tuple[np.ndarray, np.ndarray]:
    """For each set, the first set of its component, and how many documents have a set that links with it.

    ``documents`` tells how many have each set.  With ``across``, only sets of different tiles are compared.
    """
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    _, codes = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    sizes, documents, tiles = sizes[order], documents[order], tiles[order]
    starts = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(sizes)), sizes)
    points = np.bincount(owner * GROUPS + codes % GROUPS, minlength=len(sizes) * GROUPS).reshape(-1, GROUPS).astype(np.int32)
    tree, member = CountTree(points, sizes), np.arange(len(sizes))
    held, links = np.zeros(codes.max() + 1, dtype=np.int32), np.zeros(len(sizes), dtype=np.int64)
    for i in range(len(sizes)):
        near = tree.search(points[i], sizes[i])
        near = near[(near > i) & (tiles[near] != tiles[i])] if across else near[near > i]
        if not len(near):
            continue
        own = codes[starts[i]:starts[i] + sizes[i]]
        held[own] = 1
        for part in np.split(near, np.flatnonzero(np.diff(np.cumsum(sizes[near]) // MOST_COMPARED)) + 1):
            counts, edges = sizes[part], np.cumsum(sizes[part]) - sizes[part]
            theirs = codes[np.repeat(starts[part] - edges, counts) + np.arange(counts.sum())]
            common = np.add.reduceat(held[theirs], edges)
            part = part[100 * common >= SHARE * (sizes[i] + counts - common)]
            links[i] += documents[part].sum()
            links[part] += documents[i]
            for other in np.unique(member[part]):
                if other != member[i]:
                    member[member == max(member[i], other)] = min(member[i], other)
        held[own] = 0
    first, total = np.empty(len(sizes), dtype=np.int64), np.empty(len(sizes), dtype=np.int64)
    first[order], total[order] = order[member], links
    return first, total


def link_sets(sets: DataFrame, held: DataFrame) -> DataFrame:
    """``a, b, links``: edges between the nodes of ``sets`` (digest, node, documents) that connect all linked ones.

    ``held`` has the hashes and rarest hashes of each digest and node, and maybe of further nodes.
    The ``links`` of all rows of ``a`` add up to the documents whose sets link with it.
    """
    keys = materialize(rare_keys(held.join(sets.select("node"), "node", "left_semi")))
    shared = keys.groupBy("key").agg(F.min("node").alias("b"), F.max("node").alias("most")).filter("b < most")
    near = components(keys.join(shared, "key").select(F.col("node").alias("a"), "b").distinct())
    sizes = near.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    bins = max(1, (near.count() * 4) // BIN)
    tiles = F.ceil(F.col("size") / BIN).cast("int")
    own = F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int")
    placed = (
        near.join(sizes, "component").withColumn("tiles", tiles).withColumn("tile", own)
        # Small components share bins; a large one has a bin for every pair of its tiles.
        .withColumn("bin", F.when(F.col("tiles") == 1, F.pmod(F.xxhash64("component"), F.lit(bins)))
                    .otherwise(-F.col("component") - 1))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .select("node", "bin", "tile", F.least("tile", "other").alias("i"), F.greatest("tile", "other").alias("j"))
    )

    def joined(rows: pa.Table) -> pa.Table:
        nodes = rows["node"].to_numpy()
        first, links = linked([unpack(h) for h in rows["hashes"].to_pylist()],
                              rows["documents"].to_numpy(), rows["tile"].to_numpy(), rows["i"][0] != rows["j"][0])
        some = links > 0
        return pa.table({"a": nodes[some], "b": nodes[first[some]], "links": links[some]})

    return placed.join(sets, "node").join(held.drop("rare"), ["node", "digest"]).groupBy("bin", "i", "j").applyInArrow(
        joined, "a bigint, b bigint, links bigint")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, n_links`` for every row; a component is named by its smallest doc_id.

    ``n_links`` counts the other documents that the row's own links with; it is null for rows without an id.
    """
    found = materialize(shingle_sets(docs))
    sets = materialize(found.filter("digest IS NOT NULL AND doc_id IS NOT NULL").groupBy("digest").agg(
        F.min("doc_id").alias("node"), F.count_distinct("doc_id").alias("documents")))
    held = found.filter("hashes IS NOT NULL").select(F.col("doc_id").alias("node"), "digest", "hashes", "rare")
    edges = materialize(link_sets(sets, held))
    links = edges.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    names = sets.select("digest", "node", "documents").join(
        components(edges.select("a", "b")), "node", "left").join(links, "node", "left").select(
        "digest", F.coalesce("component", "node").alias("component_id"),
        (F.col("documents") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return found.drop("hashes", "rare").join(names, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("n_links", F.lit(0).cast("long"))).alias("n_links"))
