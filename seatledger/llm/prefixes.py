"""A trie of conversations: every sequence of first turns that occurs, with what lies below it.

Conversations with equal turns become one entry, and entries are sorted by their turns, so all that begin alike are neighbours.
With the number of turns that each entry shares with the next (the LCP), a prefix of ``d`` turns
covers the entries around any one of its own as long as the smallest LCP in between is at least ``d``.
A sparse table gives that minimum for any range in one step, so each prefix finds its two ends
by binary search, independently of all others.  Counts below a prefix are then differences of running sums.

The sorted entries are dealt to blocks of consecutive ones.  A prefix that reaches the edge of its block
may go on in the next; the parts of these few prefixes are added up afterwards.

A turn is its role and text, null as empty, and is compared by a 128-bit hash.  Rows of a conversation are
ordered by ``turn`` (null first); those of equal ``turn`` have a fixed order, and a repeated row is a turn of its own.
Rows without a ``conv_id`` take no part.  Without conversations there are no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatledger.session import stored

#: Turns in a block of the sorted conversations, on average.
BLOCK = 1 << 18
HASH = 16
NOBODY = hashlib.sha256(b"").hexdigest()


def sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id, path, words``: the joined hashes of a conversation's turns, and the number of words of each."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    named = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
    hashed = turns.filter("conv_id IS NOT NULL").select("conv_id", F.struct(
        "turn", F.substring(F.sha2(named, 256), 1, 2 * HASH).alias("hash"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words")).alias("t"))
    grouped = hashed.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    if conversations is not None:
        grouped = conversations.filter("conv_id IS NOT NULL").select("conv_id").distinct().join(grouped, "conv_id", "full")
    return grouped.select("conv_id", F.coalesce(F.unhex(F.array_join("t.hash", "")), F.lit(b"")).alias("path"),
                          F.coalesce("t.words", F.array().cast("array<bigint>")).alias("words"))


def members(found: DataFrame) -> DataFrame:
    """``key, conv_id, copies, ends``: for each distinct sequence its smallest conversation, how many there are, and
    the SHA-256 of their ids in ascending order.

    The ids of a sequence pass through one task as a stream, since a digest can't be put together from parts.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = first = digest = None
        copies = 0
        schema = pa.schema([("key", pa.string()), ("conv_id", pa.int64()), ("copies", pa.int64()), ("ends", pa.string())])
        for batch in batches:
            done = []
            for new_key, conv_id in zip(batch["key"].to_pylist(), batch["conv_id"].to_pylist()):
                if new_key == key:
                    digest.update(b",%d" % conv_id)
                    copies += 1
                    continue
                if key is not None:
                    done.append((key, first, copies, digest.hexdigest()))
                key, first, copies, digest = new_key, conv_id, 1, hashlib.sha256(b"%d" % conv_id)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), schema)], schema=schema)
        if key is not None:
            yield pa.RecordBatch.from_pylist(
                [{"key": key, "conv_id": first, "copies": copies, "ends": digest.hexdigest()}], schema=schema)

    return found.select("key", F.col("conv_id").cast("long")).repartition("key").sortWithinPartitions(
        "key", "conv_id").mapInArrow(digests, "key string, conv_id bigint, copies bigint, ends string")


def shared_turns(hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How many first turns each entry has in common with the next one."""
    common = np.minimum(sizes[:-1], sizes[1:])
    entry = np.repeat(np.arange(len(common)), common)
    turn = np.arange(len(entry)) - np.repeat(np.cumsum(common) - common, common)
    differ = np.flatnonzero((hashes[starts[entry] + turn] != hashes[starts[entry + 1] + turn]).any(axis=1))
    np.minimum.at(common, entry[differ], turn[differ])
    return common


class Minima:
    """A sparse table: the minimum of every run of 1, 2, 4, ... values."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while len(self.levels[-1]) > (step := 1 << len(self.levels) - 1):
            self.levels.append(np.minimum(self.levels[-1][:-step], self.levels[-1][step:]))

    def reach(self, at: np.ndarray, least: np.ndarray, ahead: bool) -> np.ndarray:
        """How far each position can go while no value on its way is below ``least``."""
        at = at.copy()
        for level in reversed(range(len(self.levels))):
            values, step = self.levels[level], 1 << level
            start = at if ahead else at - step
            inside = np.flatnonzero((start >= 0) & (start < len(values)))
            inside = inside[values[start[inside]] >= least[inside]]
            at[inside] += step if ahead else -step
        return at

    def between(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The minimum from ``first`` to ``last``, both included."""
        level = np.frexp(last - first + 1)[1] - 1
        out = np.empty(len(first), dtype=np.int64)
        for one in np.unique(level):
            some, values = level == one, self.levels[one]
            out[some] = np.minimum(values[first[some]], values[last[some] - (1 << one) + 1])
        return out


def _names(path: bytes) -> np.ndarray:
    """A name for each prefix of a path, from the empty one on."""
    digest, names = hashlib.blake2b(digest_size=HASH), []
    for at in range(0, len(path) + 1, HASH):
        names.append(digest.digest())
        digest.update(path[at:at + HASH])
    return np.array(names, dtype=object)


NODE = {"node": "binary", "parent": "binary", "depth": "bigint", "conv_id": "bigint", "parent_conv_id": "bigint",
        "n_convs": "bigint", "n_children": "bigint", "n_leaves": "bigint", "saved_tokens": "bigint", "ends": "string"}


def block_nodes(block: pa.Table, following: pa.Table) -> pa.Table:
    """The prefixes of a block of entries, or their parts inside it.

    ``following`` holds the path behind the block, if any.  ``node`` names a prefix that may go on outside, ``parent``
    one that contains this prefix and may do so; the smallest conversation of any other parent is known here.
    """
    block = block.sort_by("path")
    paths, n = block["path"].to_pylist(), block.num_rows
    behind = following["next"].to_pylist()[:1] if following.num_rows else [None]
    every = paths + [b"" if behind[0] is None else behind[0]]
    sizes = np.array([len(p) // HASH for p in every])
    starts = np.cumsum(sizes) - sizes
    shared = shared_turns(np.frombuffer(b"".join(every), dtype=np.uint64).reshape(-1, 2), starts, sizes)
    if behind[0] is None:
        shared[-1] = -1
    sizes, starts, copies = sizes[:n], starts[:n], block["copies"].to_numpy()

    # A prefix is looked up at its last entry; the block's last entry stands for all of its own.
    least = np.append(shared[:-1] + 1, 0)
    count = sizes - least + 1
    entry = np.repeat(np.arange(n), count)
    depth = np.arange(len(entry)) - np.repeat(np.cumsum(count) - count - least, count)
    table, smallest = Minima(shared[:-1]), Minima(block["conv_id"].to_numpy())
    first, last = table.reach(entry, depth, ahead=False), table.reach(entry, depth, ahead=True)
    above = np.maximum(depth - 1, 0)
    parents = smallest.between(table.reach(entry, above, ahead=False), table.reach(entry, above, ahead=True))

    def total(values: np.ndarray, end: np.ndarray) -> np.ndarray:
        sums = np.append(0, np.cumsum(values))
        return sums[end] - sums[first]

    words = np.append(0, np.cumsum(pc.list_flatten(block["words"]).to_numpy()))
    up_to = lambda who, turns: words[starts[who] + turns] - words[starts[who]]
    whole, some = up_to(np.arange(n), sizes), np.arange(n)
    convs = total(copies, last + 1)
    said = total(copies * whole, last + 1) - convs * up_to(entry, above)
    once = total(whole - up_to(some, np.maximum(shared, 0)), last) + whole[last] - up_to(
        last, np.maximum(shared[last], above))

    # Below a prefix, a new child ends wherever exactly its own turns are shared with the next entry.
    ending = np.flatnonzero(sizes > shared)
    ending = np.sort(shared[ending] * (n + 1) + ending)
    children = np.searchsorted(ending, depth * (n + 1) + last) - np.searchsorted(ending, depth * (n + 1) + first)
    children += (shared[last] <= depth) & (sizes[last] > depth)

    # Only prefixes of the first and the last entry can go on outside.
    from_first = np.minimum.accumulate(np.append(sizes[0], shared[:-1]))
    to_last = np.minimum.accumulate(np.append(shared[:-1], sizes[-1])[::-1])[::-1]
    head, tail = _names(paths[0]), _names(paths[-1])

    def named(depths: np.ndarray) -> np.ndarray:
        out = np.full(len(depths), None, dtype=object)
        at_end, at_start = depths <= to_last[entry], depths <= from_first[entry]
        out[at_end] = tail[depths[at_end]]
        out[at_start] = head[depths[at_start]]
        return out

    outside = named(above)
    outside[depth == 0] = None
    known = np.equal(outside, None) & (depth > 0)
    ends = np.array(block["ends"].to_pylist(), dtype=object)[first]
    ends[sizes[first] != depth] = None
    return pa.table({
        "node": pa.array(named(depth), pa.binary()), "parent": pa.array(outside, pa.binary()), "depth": depth,
        "conv_id": smallest.between(first, last), "parent_conv_id": pa.array(parents, mask=~known),
        "n_convs": convs, "n_children": children, "n_leaves": total(sizes > shared, last + 1),
        "saved_tokens": said - once, "ends": pa.array(ends, pa.string())})


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block: int = BLOCK) -> DataFrame:
    """One row for each node: ``conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends_sha256``.

    ``turns`` has ``conv_id, turn, role, text``; ``conversations`` may name further conversations, which have no turns.
    A node is named by its depth and the smallest conversation that begins with it.  ``saved_tokens`` counts the words
    that need not be stored again for all others below it, ``ends_sha256`` the conversations that end right there.
    """
    found = stored(sequences(turns, conversations).withColumn("key", F.sha2("path", 256)), "sequences")
    distinct = found.groupBy("key").agg(F.first("path").alias("path"), F.first("words").alias("words"))
    entries = distinct.join(members(found), "key").drop("key")
    blocks = max(1, (found.agg(F.sum(F.size("words"))).first()[0] or 0) // block)
    dealt = stored(entries.repartitionByRange(blocks, "path").withColumn("block", F.spark_partition_id()), "entries")
    # One row for each block, so a single window is enough.
    following = dealt.groupBy("block").agg(F.min("path").alias("first")).select(
        "block", F.lead("first").over(Window.orderBy("block")).alias("next"))
    nodes = stored(dealt.groupBy("block").cogroup(following.groupBy("block")).applyInArrow(
        block_nodes, ", ".join(map(" ".join, NODE.items()))), "nodes")

    sums = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    joined = stored(nodes.filter("node IS NOT NULL").groupBy("node", "parent", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.max("ends").alias("ends"), *[F.sum(c).alias(c) for c in sums]), "joined")
    columns = ["conv_id", "depth", "parent_conv_id", *sums, F.coalesce("ends", F.lit(NOBODY)).alias("ends_sha256")]
    every = nodes.filter("node IS NULL").drop("node").unionByName(
        joined.drop("node").withColumn("parent_conv_id", F.lit(None).cast("long")))
    inner = every.filter("parent IS NOT NULL").drop("parent_conv_id").join(
        joined.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")), "parent")
    return every.filter("parent IS NULL").select(*columns).unionByName(inner.select(*columns))
