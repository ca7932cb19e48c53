"""SentencePiece BPE encoding by longest matches and backtracking.

Merging the best pair of a text again and again gives a sequence of pieces in which every
two neighbours stand on their own: the same merges applied to just these two give the
two back.  So an encoding can be found from left to right.  An Aho-Corasick automaton gives the longest
piece that starts at each character; a piece is taken if it stands beside the one before,
else shorter ones are tried.  Where none fits, the position is marked as failed in a
bitfield and the piece before is given up for a shorter one.  A position fails once at
most, so the work grows with the text.

Texts are first cut where no piece can lie across (such as before a space or a full stop), and a worker
remembers how it has encoded the parts.

Null and empty texts have no pieces, only the end id.  The model must be a BPE model with pieces for
all 256 bytes, which stand for characters that it does not know.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seatledger.llm.batches import cut, int_lists

#: A worker forgets what it has encoded beyond so many characters.
REMEMBERED = 12_000_000


def parts_pattern(pieces: set[str]) -> re.Pattern:
    """Finds the parts of a text that no piece leaves: signs with the letters behind them, or a lone character."""
    pairs = {pair for piece in pieces for pair in zip(piece, piece[1:])}
    joined = {character for pair in pairs for character in pair}
    signs = {character for character in joined if not character.isalpha()}
    # Signs that some piece has behind a letter don't begin a part.
    while inner := {b for a, b in pairs if a not in signs and b in signs}:
        signs -= inner
    some = lambda characters: f"[{re.escape(''.join(sorted(characters)))}]" if characters else "(?!)"
    return re.compile(f"{some(signs)}*{some(joined - signs)}+|{some(signs)}+|.", re.DOTALL)


class PieceCodec:
    """The pieces of one model, the automaton over them, and what has been encoded so far."""

    def __init__(self, path: str):
        import ahocorasick
        import sentencepiece

        model = self.library = sentencepiece.SentencePieceProcessor(model_file=path)
        every = range(model.get_piece_size())
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in every if model.is_byte(i)}
        if len(self.bytes) < 256:
            raise ValueError("the model has no pieces for single bytes")
        self.ids = {model.id_to_piece(i): i for i in every
                    if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}
        self.parts = parts_pattern(set(self.ids))
        self.scores = {piece: model.get_score(i) for piece, i in self.ids.items()}
        # Backwards, the longest match that ends at a character is the longest piece that starts there.
        self.starts = ahocorasick.Automaton()
        for piece in self.ids:
            self.starts.add_word(piece[::-1], len(piece))
        self.starts.make_automaton()
        self.pairs: dict[tuple[str, str], bool] = {}
        self.known: dict[str, bytes] = {}
        self.remembered = 0

    def merged(self, text: str) -> list[str]:
        """Merge the pair of highest score, the leftmost of equals, until none is left."""
        parts = list(text)
        while len(parts) > 1:
            found = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not found:
                break
            at = min(found)[1]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def beside(self, left: str, right: str) -> bool:
        """Whether merging the two pieces' characters gives these two pieces; ``left`` is empty at the start."""
        if len(self.pairs) > 2_000_000:
            self.pairs.clear()
        stands = self.pairs[left, right] = self.merged(left + right) == ([left, right] if left else [right])
        return stands

    def split(self, text: str) -> list[str]:
        """The pieces of one part; characters that the model doesn't know stay single."""
        longest, last = [1] * len(text), len(text) - 1
        for end, size in self.starts.iter(text[::-1]):
            if size > longest[last - end]:
                longest[last - end] = size
        failed, pairs, ids = bytearray(len(text) // 8 + 1), self.pairs, self.ids
        pieces, before, at, size = [], "", 0, longest[0]
        while at <= last:
            while size:
                end = at + size
                if not failed[end >> 3] & 1 << (end & 7):
                    piece = text[at:end]
                    if size == 1 or piece in ids:
                        stands = pairs.get((before, piece))
                        if self.beside(before, piece) if stands is None else stands:
                            break
                size -= 1
            if size:
                pieces.append(piece)
                before, at = piece, end
                size = longest[at] if at <= last else 0
            else:
                failed[at >> 3] |= 1 << (at & 7)
                given_up = pieces.pop()
                at, size = at - len(given_up), len(given_up) - 1
                before = pieces[-1] if pieces else ""
        return pieces

    def _learn(self, part: str) -> bytes:
        ids = []
        for piece in self.split(part):
            known = self.ids.get(piece)
            ids += [known] if known is not None else [self.bytes[b] for b in piece.encode()]
        self.remembered += len(part)
        data = self.known[part] = np.array(ids, dtype=np.int32).tobytes()
        return data

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text, with the end id, as bytes of 32-bit integers."""
        end, out = np.int32(self.library.eos_id()).tobytes(), []
        for text in texts:
            if self.remembered > REMEMBERED:
                self.known, self.remembered = {}, 0
            known, learn = self.known, self._learn
            parts = self.parts.findall(self.library.normalize(text)) if text else []
            out.append(b"".join([known.get(p) or learn(p) for p in parts]) + end)
        return out


@lru_cache(maxsize=1)
def codec(path: str) -> PieceCodec:
    """The worker's codec; tasks that share a worker share what it has learned."""
    return PieceCodec(path)


def round_trip(docs: DataFrame, model: str, column: str = "text") -> DataFrame:
    """Replace the text column by ``ids`` (array<int>) and by ``decoded``, the text that the library reads from them."""
    kept = [c for c in docs.columns if c not in (column, "ids", "decoded")]

    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in cut(batches, column):
            ids = codec(model).encode(batch[column].to_pylist())
            decoded = [codec(model).library.decode(np.frombuffer(i, dtype=np.int32).tolist()) for i in ids]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in kept), int_lists(ids), pa.array(decoded, pa.string())], [*kept, "ids", "decoded"])

    schema = docs.select(*kept).schema.add("ids", T.ArrayType(T.IntegerType())).add("decoded", T.StringType())
    return docs.select(*kept, column).mapInArrow(both, schema)


def round_trip_report(docs: DataFrame, model: str) -> DataFrame:
    """Per document, the number of ids and checksums of the ids and of the decoded text."""
    return round_trip(docs.select("doc_id", "text"), model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
