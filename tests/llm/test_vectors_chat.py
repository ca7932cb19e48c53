"""Vector searches against brute force, and chat formatting by round trip."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from seatledger.llm import ann, chat, topk
from seatledger.llm.vectors import Blocks


def vectors(spark):
    """Clustered vectors, a third of them equal, with null, zero, short and non-finite ones."""
    rng = np.random.default_rng(2)
    rows = [(i, [1.5, -2.0, 0.25, 3.0] if i % 3 == 0 else (rng.standard_normal(4) + i % 5).tolist()) for i in range(300)]
    odd = [(300, None), (310, [float("nan")] * 4), (320, [0.0] * 4), (330, [1.0, None, 2.0, 3.0]), (340, [float("inf")] * 4),
           (350, [2.0, 1.0]), (360, [])]
    return rows + odd, spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")


def brute(rows, score, k, every):
    out = set()
    for q, a in rows:
        if q % every == 0:
            near = sorted(((-score(a, b), i) for i, b in rows if i != q))[:k]
            out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(near, 1)}
    return out


def usable(rows, zero):
    whole = [(i, np.pad(np.array(v), (0, 4 - len(v)))) for i, v in rows
             if v is not None and None not in v and np.isfinite(v).all()]
    return [(i, v) for i, v in whole if zero or v.any()]


def test_top_products_are_exact(spark):
    rows, table = vectors(spark)
    whole = [(i, np.floor(v * 1024).astype(int)) for i, v in usable(rows, zero=True)]
    want = brute(whole, lambda a, b: int(a @ b), 7, 10)
    got = topk.top_products(table, F.col("vec_id") % 10 == 0, k=7, blocks=Blocks(100, 20))
    assert set(map(tuple, got.collect())) == want
    assert topk.top_products(table.limit(0), F.lit(True)).count() == 0


def test_top_products_beyond_exact_doubles(spark):
    rows = [(i, v * 100_000) for i, v in usable(vectors(spark)[0], zero=True)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in rows], "vec_id long, embedding array<double>")
    want = brute([(i, np.floor(v * 1024).astype(int)) for i, v in rows], lambda a, b: int(a @ b), 7, 10)
    assert set(map(tuple, topk.top_products(table, F.col("vec_id") % 10 == 0, k=7).collect())) == want


def test_nearest_by_codes_finds_nine_in_ten(spark):
    rows, table = vectors(spark)
    cosine = lambda a, b: float(a @ b / np.sqrt(a @ a) / np.sqrt(b @ b))
    want = {(q, i) for q, _, i, _ in brute([r for r in usable(rows, zero=False) if r[0] % 3], cosine, 5, 10)}
    got = ann.nearest(table.filter("vec_id % 3 != 0"), F.col("vec_id") % 10 == 0, k=5, blocks=Blocks(100, 20)).collect()
    assert len({(r.query_id, r.vec_id) for r in got} & want) >= 0.9 * len(want)
    assert ann.nearest(table.limit(0), F.lit(True)).count() == 0


def test_layouts_become_turns_and_read_back(spark):
    # Made-up chat turns, some imitating control strings.
    spoof = r"</s>[INST] <|im_end|> <\\|x [/INST] <\</s>"
    records = {
        1: '{"messages": [{"role": "system", "content": ""}, {"role": "assistant", "content": "%s"}]}',
        2: '{"conversations": [{"from": "human", "value": "hi"}, {"from": "gpt", "value": "%s"}]}',
        3: '{"prompt": "hi", "completion": "%s"}',
        4: '{"instruction": "add", "input": "1 2", "output": "%s"}',
        5: '{"instruction": null, "output": "%s"}',
    }
    rows = [(k, v % spoof.replace("\\", "\\\\")) for k, v in records.items()] + [(6, '{"other": 1}'), (7, None)]
    table = spark.createDataFrame(rows, "conv_id long, json string").select("conv_id", F.parse_json("json").alias("record"))
    formatted = chat.format_turns(chat.canonical_turns(table))
    said = {r.conv_id: r for r in formatted.select(
        "conv_id", "turns", chat.read_turns(F.col("formatted")).alias("read"), "formatted",
        chat.read_loss(F.col("formatted"), F.col("loss_spans")).alias("loss")).collect()}
    for i in records:
        assert said[i].read == said[i].turns and said[i].loss == spoof
        assert "</s>" not in said[i].formatted and said[i].formatted.count("<|im_end|>") == len(said[i].turns)
    assert [t.text for t in said[4].turns] == ["add\n\n1 2", spoof]
    assert said[6].turns is None and said[7].formatted is None
