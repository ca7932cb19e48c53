"""Encoding by backtracking gives the library's ids, for texts of all kinds."""

from __future__ import annotations

import random

import numpy as np
import pytest

from seatledger.llm import pieces
from tests.llm.conftest import vocabulary


@pytest.fixture(scope="module")
def codec():
    return pieces.PieceCodec(vocabulary("piece_bpe_32k.model"))


def test_random_texts_equal_the_library(codec):
    rng = random.Random(8)
    signs = [chr(rng.randrange(32, 0x2ff)) for _ in range(200)] + [chr(rng.randrange(0x300, 0xd7ff)) for _ in range(200)]
    signs += list(" " * 50 + "=-_.aeiou\n\t0019" * 10) + ["▁", "🙂", "\0"]
    known = list(codec.ids)
    kinds = [lambda: "".join(rng.choices(signs, k=rng.randrange(60))),
             lambda: "".join(rng.choices(known, k=rng.randrange(1, 12))),
             lambda: "".join(rng.choice(" =-_.a\n#*/") * rng.randrange(1, 70) for _ in range(5)),
             lambda: "".join(rng.choices("aeinorst hdl", k=rng.randrange(80)))]
    texts = [rng.choice(kinds)() for _ in range(12_000)]
    texts += ["=" * 300_000, " " * 100_001, "ab" * 100_000]
    found = [np.frombuffer(ids, dtype=np.int32).tolist() for ids in codec.encode(texts)]
    assert found == codec.library.encode(texts, add_eos=True)


def test_documents(spark, docs, no_docs, texts, codec):
    model = vocabulary("piece_bpe_32k.model")
    rows = pieces.round_trip(docs, model).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        text = texts[row["doc_id"] // 3] or ""
        assert row["ids"] == codec.library.encode(text, add_eos=True)
        assert row["decoded"] == codec.library.decode(row["ids"])
    assert rows[0]["ids"] == [codec.library.eos_id()]
    assert pieces.round_trip(no_docs, model).count() == 0
    assert pieces.round_trip_report(docs, model).count() == len(rows)
