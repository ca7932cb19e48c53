"""The request-log reader against an independent binder written with Python's json module."""

from __future__ import annotations

import json
import re
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from seatledger.sources import commands as C
from seatledger.tables import load_tables
from tests.conftest import data_dir

RFC3339 = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$")
INT64 = (-(1 << 63), (1 << 63) - 1)


class Malformed(Exception):
    pass


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise Malformed("duplicate key")
    return dict(pairs)


def _reject_constant(name):
    raise Malformed(name)


def _is_int(v):
    return isinstance(v, int) and not isinstance(v, bool) and INT64[0] <= v <= INT64[1]


def bind(route, body):
    """``(malformed, fields)`` for one request, following the binding rules."""
    if route in C.BODYLESS:
        return False, {}
    if body is None or body == "":
        return True, {}
    try:
        value = json.loads(body, object_pairs_hook=_no_duplicates, parse_float=Decimal,
                           parse_constant=_reject_constant)
    except (ValueError, Malformed):
        return True, {}
    if not isinstance(value, dict):
        return True, {}
    out = {}
    for field, kind in C.BODY_FIELDS.get(route, {}).items():
        v = value.get(field)
        if kind == C.ID:
            if v is not None and not _is_int(v):
                return True, {}
            out[field] = 0 if v is None else v
        elif kind == C.NUMBER:
            if v is not None and (isinstance(v, bool) or not isinstance(v, (int, Decimal))):
                return True, {}
            amount = Decimal(0) if v is None else Decimal(v).quantize(Decimal("0.01"), ROUND_HALF_UP)
            if abs(amount) >= Decimal(10) ** 10:
                return True, {}
            out[field] = amount
        elif kind in (C.TEXT, C.TIME):
            if v is not None and not isinstance(v, str):
                return True, {}
            if kind == C.TIME and v is not None and not RFC3339.match(v):
                return True, {}
            out[field] = "" if (v is None and kind == C.TEXT) else v
        elif kind == C.FLAG:
            if v is not None and not isinstance(v, bool):
                return True, {}
            out[field] = bool(v)
        elif kind == C.ID_LIST:
            if v is not None and (not isinstance(v, list) or any(x is not None and not _is_int(x) for x in v)):
                return True, {}
            out[field] = [0 if x is None else x for x in (v or [])]
    return False, out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_read_commands_matches_python_binding(spark, scale):
    path = data_dir(scale)
    raw = pq.read_table(f"{path}/api_requests.parquet").to_pylist()
    expected = {}
    for r in raw:
        expected.setdefault(r["seq"], r)
    got = {r["seq"]: r.asDict() for r in C.read_commands(load_tables(spark, path).api_requests).collect()}
    assert set(got) == set(expected)
    problems = []
    for seq, r in expected.items():
        malformed, fields = bind(r["route"], r["body"])
        row = got[seq]
        if row["malformed"] != malformed:
            problems.append((seq, r["body"], "malformed", row["malformed"]))
            continue
        for column in C.READ_COMMAND_COLUMNS:
            want = fields.get(column) if (not malformed and column in C.BODY_FIELDS.get(r["route"], {})) else None
            if column == "amount" and want is not None:
                want = Decimal(want)
            if row[column] != want:
                problems.append((seq, r["body"], column, row[column], want))
    assert not problems, f"{len(problems)} differ: {problems[:5]}"


def test_wrong_types_and_defaults(spark):
    # made-up bodies for the test: wrong types, missing fields, unknown fields and broken JSON
    rows = [
        (1, C.BOOK, '{"passenger_id": "12", "flight_id": 3}'),
        (2, C.BOOK, '{"passenger_id": 1.5, "flight_id": 3}'),
        (3, C.BOOK, '{"flight_id": 3, "client": "x"}'),
        (4, C.REFUND, '{"sale_id": 7, "amount": 12.345}'),
        (5, C.REFUND, '{"sale_id": 7, "amount": "12.5"}'),
        (6, C.CART_PAY, '{"booking_ids": [3, 3, 9]}'),
        (7, C.CART_PAY, '{"booking_ids": [3, "9"]}'),
        (8, C.PAY, '{"booking_id": 5'),
        (9, C.CUSTOMER_PAY, None),
        (10, C.BOOK, '[1, 2]'),
        (11, C.REFUND, '{"sale_id": 7, "amount": -0.005}'),
    ]
    df = spark.createDataFrame(
        [(s, None, r, 1, None, b) for s, r, b in rows],
        "seq long, ts timestamp, route string, actor_user_id long, target_id long, body string")
    got = {r["seq"]: r for r in C.read_commands(df).collect()}
    assert [got[s]["malformed"] for s in range(1, 12)] == [
        True, True, False, False, True, False, True, True, False, True, False]
    assert got[3]["passenger_id"] == 0 and got[3]["flight_id"] == 3
    assert got[4]["amount"] == Decimal("12.35")
    assert got[11]["amount"] == Decimal("-0.01")
    assert got[6]["booking_ids"] == [3, 3, 9]
