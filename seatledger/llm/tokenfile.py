"""Token ids of a corpus in files of compressed byte planes.

Documents are encoded with a ``tokenizers`` vocabulary, each closed by an end
id, and stored in ascending ``doc_id`` order.  A segment is a run of whole
documents.  Its ids are cut into blocks of fixed size; each block is transposed
into planes (all lowest bytes, then all second bytes, ...), and every plane is
compressed with zstandard on its own.  The upper planes are nearly constant and
take almost no room.  Beside the planes a segment keeps its chunk index: the
compressed size of every plane, and where each document begins.

Segments are rows of a Parquet data set, so writing is atomic, a lost task is
simply run again, and the index can be read without the payload.

Null texts are stored as empty ones, which hold only the end id.  Repeated ids
keep a row each.  An empty table gives files without rows.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatledger.llm.batches import cut

SEGMENT = "part int, offset bigint, n_ids bigint, doc_ids array<bigint>, lengths array<int>, " \
          "plane_sizes array<int>, planes binary"
WIDTH = 4
#: Characters at which str.split() parts words but the vocabulary's own pattern does not.
SEPARATORS = "\x1c\x1d\x1e\x1f"


def byte_letters() -> list[str]:
    """The character by which a byte-level vocabulary spells each byte: itself if printable, else one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (chr(256 + i) for i in range(256))
    return [chr(b) if b in printable else next(others) for b in range(256)]


class WordIds(dict):
    """Ids of white-space separated words as bytes of 32-bit integers, each word encoded once.

    The vocabulary never joins characters across white space, so a text's ids
    are those of its words.  ``most`` bounds the words that are remembered.
    """

    def __init__(self, vocabulary: str, most: int = 1_000_000):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer, self.most = Tokenizer.from_file(vocabulary), most
        self.tokenizer.encode_special_tokens = True
        self.model, self.letters = self.tokenizer.model, byte_letters()

    def encode(self, text: str) -> bytes:
        if any(c in text for c in SEPARATORS):
            return self.library(text)
        if len(self) > self.most:
            self.clear()
        return b"".join(map(self.__getitem__, text.split()))

    def library(self, text: str) -> bytes:
        return packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def normalized(self, word: str) -> str:
        """The word as the vocabulary normalizes it, which only lowers the case of ASCII letters."""
        return word.lower() if word.isascii() else self.tokenizer.normalizer.normalize_str(word)

    def __missing__(self, word: str) -> bytes:
        stem, last = word[:-1], word[-1]
        # Some letters, such as a capital I with a dot, are more than letters once they are normalized.
        if last in ".," and stem.isalpha() and (stem.isascii() or self.normalized(stem).isalpha()):
            ids = self[stem] + self[last]
        elif word.isalpha() and (plain := self.normalized(word)).isalpha():
            # A word of letters only is one piece, which the model can take directly.  ASCII letters spell themselves.
            ids = self[plain] if plain != word else packed([t.id for t in self.model.tokenize(
                word if word.isascii() else "".join(map(self.letters.__getitem__, word.encode())))])
        else:
            ids = self.library(word)
        self[word] = ids
        return ids


def packed(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def pack(ids: np.ndarray, block_ids: int, level: int) -> tuple[list[int], bytes]:
    """Compressed planes of each block of ids, and the size of every plane."""
    press = zstandard.ZstdCompressor(level=level)
    planes = [press.compress(plane.tobytes()) for at in range(0, len(ids), block_ids)
              for plane in ids[at:at + block_ids].view(np.uint8).reshape(-1, WIDTH).T]
    return [len(p) for p in planes], b"".join(planes)


def unpack(sizes: Iterable[int], planes: bytes) -> np.ndarray:
    """The ids that ``pack`` stored."""
    open_, at, found, blocks = zstandard.ZstdDecompressor(), 0, [], []
    for size in sizes:
        found.append(np.frombuffer(open_.decompress(planes[at:at + size]), dtype=np.uint8))
        at += size
        if len(found) == WIDTH:
            blocks.append(np.ascontiguousarray(np.stack(found, axis=1)).view("<u4").ravel())
            found = []
    return np.concatenate(blocks) if blocks else np.zeros(0, dtype="<u4")


def write_tokens(docs: DataFrame, folder: str, vocabulary: str, end_id: int, segment_ids: int = 1 << 20,
                 block_ids: int = 1 << 16, level: int = 3) -> None:
    """Encode ``docs`` (doc_id, text) and write the ids to ``folder`` in ascending doc_id order."""
    end = np.array([end_id], dtype="<u4").tobytes()

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, words, offset = TaskContext.get().partitionId(), WordIds(vocabulary), 0
        doc_ids, texts, held = [], [], 0

        def closed() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(texts), dtype="<u4")
            sizes, planes = pack(ids, block_ids, level)
            row = {"part": part, "offset": offset, "n_ids": len(ids), "doc_ids": doc_ids,
                   "lengths": [len(t) // WIDTH for t in texts], "plane_sizes": sizes, "planes": planes}
            return pa.RecordBatch.from_pylist([row], schema=schema)

        for batch in cut(batches, "text"):
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                doc_ids.append(doc_id)
                texts.append(words.encode(text or "") + end)
                held += len(texts[-1]) // WIDTH
                if held >= segment_ids:
                    yield closed()
                    offset, doc_ids, texts, held = offset + held, [], [], 0
        if texts:
            yield closed()

    schema = pa.schema([("part", pa.int32()), ("offset", pa.int64()), ("n_ids", pa.int64()),
                        ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int32())),
                        ("plane_sizes", pa.list_(pa.int32())), ("planes", pa.binary())])
    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.length("text"))
     .mapInArrow(segments, SEGMENT).write.option("compression", "none").parquet(folder))


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every stored document.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian
    unsigned 32-bit integers.
    """
    stored = spark.read.parquet(folder)
    before = Window.orderBy("_first", "part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored.groupBy("part").agg(F.min(F.get("doc_ids", F.lit(0))).alias("_first"), F.sum("n_ids").alias("_ids"))
    starts = parts.select("part", F.coalesce(F.sum("_ids").over(before), F.lit(0)).alias("_start"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pydict()
                ids = unpack(row["plane_sizes"][0], row["planes"][0])
                sizes = np.array(row["lengths"][0], dtype=np.int64)
                edges = np.concatenate(([0], np.cumsum(sizes)))
                data = ids.tobytes()
                yield pa.RecordBatch.from_arrays([
                    pa.array([row["part"][0]] * len(sizes), pa.int32()), pa.array(row["doc_ids"][0], pa.int64()),
                    pa.array(edges[:-1] + row["offset"][0]), pa.array(sizes),
                    pa.array([data[a * WIDTH:b * WIDTH] for a, b in zip(edges, edges[1:])], pa.binary())],
                    ["part", "doc_id", "_within", "n_tokens", "ids"])

    found = stored.mapInArrow(documents, "part int, doc_id bigint, _within bigint, n_tokens bigint, ids binary")
    # One row for each task that wrote, so it is small whatever the corpus holds.
    return found.join(F.broadcast(starts), "part").select(
        "doc_id", (F.col("_start") + F.col("_within")).alias("start"), "n_tokens", "ids")
