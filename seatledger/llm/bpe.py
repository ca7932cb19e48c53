"""Byte-level BPE encoding and decoding with recursive queries.

The vocabulary is a file of byte strings and ranks.  A text is split by
``PATTERN``, and every distinct piece is encoded on its own: a table holds one row
per token position, starting from single bytes.  Each step of a recursive query
joins neighbouring positions with the merge table and contracts the leftmost
pair of lowest rank in each piece, until no piece has a pair left.  Decoding joins
ids with their byte strings and aggregates them in order.

DuckDB runs these queries inside each Spark task, over the task's own rows; a
piece is encoded once and then remembered, up to a bounded number of pieces.

Null and empty texts give no ids, and no ids decode to no bytes.  A piece over
``LONG`` bytes would need as many steps as it has merges; such pieces (long runs of
one kind of character) are encoded by the tiktoken library, with the same result.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seatledger.llm.batches import cut, int_lists

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Unicode white space, which is what \s means in the pattern.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: The pattern with letters, numbers and signs taken together: no piece crosses these cuts.
CHUNK = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
LONG = 256
DECODED_AT_ONCE = 250_000

ENCODE_SQL = """
WITH RECURSIVE tokens(piece, pos, stop, id, done) AS (
    SELECT b.piece, b.pos, b.pos + 1, v.id, false FROM bytes b JOIN single v ON v.byte = b.byte
  UNION ALL
    SELECT t.piece, t.pos, CASE WHEN t.pos = best.pos THEN best.stop ELSE t.stop END,
           CASE WHEN t.pos = best.pos THEN best.merged ELSE t.id END, best.piece IS NULL
    FROM tokens t LEFT JOIN (
        SELECT l.piece, min(m.merged * 4096 + l.pos) & 4095 AS pos, min(m.merged * 4096 + l.pos) >> 12 AS merged,
               arg_min(r.pos, m.merged * 4096 + l.pos) AS gone, arg_min(r.stop, m.merged * 4096 + l.pos) AS stop
        FROM tokens l
        JOIN tokens r ON r.piece = l.piece AND r.pos = l.stop
        JOIN merges m ON m.pair = l.id * 65536 + r.id
        GROUP BY l.piece
    ) best ON best.piece = t.piece
    WHERE NOT t.done AND t.pos IS DISTINCT FROM best.gone
)
SELECT piece, id FROM tokens WHERE done ORDER BY piece, pos
"""

DECODE_SQL = """
SELECT t.text, string_agg(v.characters, '' ORDER BY t.pos) AS characters
FROM tokens_in t JOIN vocabulary v ON v.id = t.id
GROUP BY t.text ORDER BY t.text
"""


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Codec:
    """One vocabulary with its merge table, open in a DuckDB connection."""

    def __init__(self, path: str, most: int = 250_000):
        import duckdb
        import regex

        self.ranks, self.most = read_ranks(path), most
        self.split = regex.compile(PATTERN.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))
        self.known: dict[str, bytes] = {}
        merges = [(self.ranks[token[:i]] * 65536 + self.ranks[token[i:]], rank) for token, rank in self.ranks.items()
                  for i in range(1, len(token)) if token[:i] in self.ranks and token[i:] in self.ranks]
        pair, merged = np.array(merges, dtype=np.int64).reshape(-1, 2).T
        singles = [(token[0], rank) for token, rank in self.ranks.items() if len(token) == 1]
        # All tables are bounded, so the database stays in memory and needs no folder.
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "200MB", "temp_directory": ""})
        self._table("merges", pair=np.ascontiguousarray(pair), merged=np.ascontiguousarray(merged))
        self._table("single", byte=np.array([s[0] for s in singles], dtype=np.uint8),
                    id=np.array([s[1] for s in singles], dtype=np.int64))
        self._table("vocabulary", id=np.array(list(self.ranks.values()), dtype=np.int32),
                    characters=pa.array([token.decode("latin-1") for token in self.ranks]))

    def _table(self, name: str, **columns) -> None:
        self.db.register("_incoming", pa.table(columns))
        self.db.execute(f"CREATE OR REPLACE TABLE {name} AS SELECT * FROM _incoming")
        self.db.unregister("_incoming")

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as bytes of 32-bit integers.

        Once more than ``most`` pieces are known, only those that occur in these texts are kept.
        """
        cut_texts = [CHUNK.findall(t) if t else [] for t in texts]
        used = set().union(*cut_texts)
        if len(self.known) > self.most:
            self.known = {c: self.known[c] for c in used.intersection(self.known)}
        new = used.difference(self.known)
        mixed = {c: self.split.findall(c) for c in new if not c.removeprefix(" ").isalpha()}
        self._learn(list(new.difference(mixed).union(*mixed.values()).difference(self.known)))
        for chunk, pieces in mixed.items():
            self.known[chunk] = b"".join(map(self.known.__getitem__, pieces))
        return [b"".join(map(self.known.__getitem__, chunks)) for chunks in cut_texts]

    def _learn(self, pieces: list[str], at_once: int = 40_000) -> None:
        """Encode pieces that are not known yet."""
        coded = [p.encode() for p in pieces]
        for piece, data in zip(pieces, coded):
            if len(data) > LONG:
                self.known[piece] = np.array(self._library().encode_ordinary(piece), dtype=np.int32).tobytes()
        short = [(p, d) for p, d in zip(pieces, coded) if len(d) <= LONG]
        for start in range(0, len(short), at_once):
            part = short[start:start + at_once]
            sizes = np.array([len(d) for _, d in part])
            self._table("bytes", piece=np.repeat(np.arange(len(part)), sizes),
                        pos=np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes),
                        byte=np.frombuffer(b"".join(d for _, d in part), dtype=np.uint8))
            rows = self.db.execute(ENCODE_SQL).fetchnumpy()
            ids = rows["id"].astype(np.int32)
            edges = np.searchsorted(rows["piece"], np.arange(len(part) + 1)) * 4
            data = ids.tobytes()
            self.known.update((p, data[a:b]) for (p, _), a, b in zip(part, edges.tolist(), edges[1:].tolist()))

    @lru_cache(maxsize=1)
    def _library(self):
        import tiktoken

        return tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=self.ranks, special_tokens={})

    def decode(self, ids: np.ndarray, sizes: np.ndarray) -> list[bytes]:
        """The bytes of each run of ids, ``sizes`` long; long runs are decoded in parts."""
        texts, out = np.repeat(np.arange(len(sizes)), sizes), [[] for _ in sizes]
        for start in range(0, len(ids), DECODED_AT_ONCE):
            part = slice(start, start + DECODED_AT_ONCE)
            self.db.register("tokens_in", pa.table({"text": texts[part], "pos": np.arange(len(ids[part])), "id": ids[part]}))
            rows = self.db.sql(DECODE_SQL).to_arrow_table()
            self.db.unregister("tokens_in")
            for text, characters in zip(rows["text"].to_pylist(), rows["characters"].to_pylist()):
                out[text].append(characters.encode("latin-1"))
        return [b"".join(parts) for parts in out]


@lru_cache(maxsize=1)
def codec(path: str) -> Codec:
    """The worker's codec; tasks that share a worker share what it has learned."""
    return Codec(path)


def encoded_batches(batches: Iterable[pa.RecordBatch], vocabulary: str, column: str, kept: list[str],
                    out: str) -> Iterator[pa.RecordBatch]:
    for batch in cut(batches, column, 3 << 20):
        ids = int_lists(codec(vocabulary).encode(batch[column].to_pylist()))
        yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), ids], [*kept, out])


def decoded_batches(batches: Iterable[pa.RecordBatch], vocabulary: str, column: str, kept: list[str],
                    out: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = np.diff(batch[column].offsets.to_numpy()).cumsum() // DECODED_AT_ONCE
        edges = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), batch.num_rows]
        for start, end in zip(edges, edges[1:]):
            part = batch.slice(start, end - start)
            ids = part[column]
            sizes = np.diff(ids.offsets.to_numpy())
            found = codec(vocabulary).decode(ids.flatten().to_numpy(zero_copy_only=False), sizes)
            yield pa.RecordBatch.from_arrays([*(part[c] for c in kept), pa.array(found, pa.binary())], [*kept, out])


def encode(docs: DataFrame, vocabulary: str, column: str = "text", out: str = "ids") -> DataFrame:
    """Replace the text column by ``out``, the text's ids as array<int>."""
    kept = [c for c in docs.columns if c not in (column, out)]
    schema = docs.select(*kept).schema.add(out, T.ArrayType(T.IntegerType()))
    return docs.select(*kept, column).mapInArrow(
        lambda batches: encoded_batches(batches, vocabulary, column, kept, out), schema)


def decode(docs: DataFrame, vocabulary: str, column: str = "ids", out: str = "decoded") -> DataFrame:
    """Replace the column of ids by ``out``, the bytes they stand for."""
    kept = [c for c in docs.columns if c not in (column, out)]
    schema = docs.select(*kept).schema.add(out, T.BinaryType())
    return docs.select(*kept, column).mapInArrow(
        lambda batches: decoded_batches(batches, vocabulary, column, kept, out), schema)


def round_trip(docs: DataFrame, vocabulary: str, column: str = "text") -> DataFrame:
    """Replace the text column by ``ids`` and by ``decoded``, the bytes that these ids stand for.

    Each task encodes and decodes in one Python worker, so an executor holds one
    merge table a core instead of two.
    """
    kept = [c for c in docs.columns if c not in (column, "ids", "decoded")]

    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in encoded_batches(batches, vocabulary, column, kept, "ids"):
            yield from decoded_batches([batch], vocabulary, "ids", [*kept, "ids"], "decoded")

    schema = docs.select(*kept).schema.add("ids", T.ArrayType(T.IntegerType())).add("decoded", T.BinaryType())
    return docs.select(*kept, column).mapInArrow(both, schema)


def round_trip_report(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Per document, the number of ids and checksums of the ids and of what they decode to."""
    return round_trip(docs.select("doc_id", "text"), vocabulary).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
