"""Small made-up tables with odd rows, shared by the tests of the training-data operators."""

from __future__ import annotations

import os
import random

import pytest


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="session")
def texts():
    """Made-up texts: null, empty, short, very long, repeated, nearly equal, and with rare characters."""
    rng = random.Random(3)
    words = ["tide", "Harbour", "moon", "règle", "größe", "über", "and", "the", "signal", "don't", "42", "..."]
    say = lambda n: " ".join(rng.choice(words) for _ in range(n))
    base = say(120)
    near = base.replace("moon", "sun", 1)
    return [None, "", " \n\t ", "one", "two words", base, base, near, base + " " + say(200), say(9000), "=" * 700,
            "a\x1cb\xa0c  d e", "日本語のテキスト と 🙂🙂", "Ωmega ΣΑΣ İstanbul", say(60) + "\n" + base[:80], say(30)]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts as documents, one row twice, with columns whose names operators might use themselves."""
    sources = ["b", "a", None, "c"]
    rows = [(i * 3, t, "en", sources[i % 4], len(t or ""), i, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(
        rows + rows[5:6], "doc_id long, text string, lang string, source string, n_chars long, size int, block string")


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.limit(0)
