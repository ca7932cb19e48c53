"""Admin, identity and request-log jobs against the plain replays in tests/sequential_admin.py."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from seatledger.plans import exports, identity
from seatledger.sources import commands as C
from seatledger.tables import load_tables
from tests import sequential_admin as A
from tests.conftest import data_dir
from tests.oracle import norm

TABLES = ["airlines", "tariffs", "flights", "passengers", "users", "bookings", "refresh_tokens"]
SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def case(request, spark):
    path = data_dir(request.param)
    rows = {name: pq.read_table(f"{path}/{name}.parquet").to_pylist() for name in TABLES}
    return load_tables(spark, path), rows


def typed(t, routes):
    return [r.asDict() for r in C.commands(t.api_requests, routes).collect()]


def compare(got: dict, expected: dict, columns):
    assert set(got) == set(expected)

    def differs(k, c):
        return norm(got[k][c]) != norm(expected[k][c])

    bad = [(k, {c: (got[k][c], expected[k][c]) for c in columns if differs(k, c)})
           for k in sorted(got) if any(differs(k, c) for c in columns)]
    assert not bad, f"{len(bad)} differ: {bad[:5]}"


def by_seq(df):
    return {r["seq"]: r.asDict() for r in df.collect()}


def test_register_users(case):
    t, rows = case
    compare(by_seq(identity.register_users(t).outcomes), A.register_users(rows, typed(t, [C.REGISTER])),
            ["accepted", "reason", "role", "email"])


def test_resolve_identities(case):
    t, rows = case
    got = by_seq(identity.resolve_identities(t).outcomes)
    want = A.resolve_identities(rows, typed(t, [C.OAUTH_CALLBACK]))
    assert {k: v["outcome"] for k, v in got.items()} == {k: v["outcome"] for k, v in want.items()}
    # the same expected user must map to the same id, and different ones to different ids
    mapping = {}
    for seq, w in want.items():
        if w["user"] is None:
            assert got[seq]["user_id"] is None
            continue
        if w["user"][0] == "stored":
            assert got[seq]["user_id"] == w["user"][1]
        mapping.setdefault(w["user"], set()).add(got[seq]["user_id"])
    assert all(len(v) == 1 for v in mapping.values())
    assert len({next(iter(v)) for v in mapping.values()}) == len(mapping)


def test_audit_token_use(case):
    t, rows = case
    uses = typed(t, [C.TOKEN_REFRESH])
    logouts = [r.asDict() for r in C.request_rows(t.api_requests, [C.LOGOUT]).collect()]
    want = A.audit_token_use(rows, uses, logouts)
    got = {r["seq"]: (r["label"], r["token_id"]) for r in identity.audit_token_use(t).collect()}
    assert got == want


def test_register_and_recent_reports(case):
    t, rows = case
    outcomes = by_seq(exports.register_reports(t).outcomes)
    for seq, c in {c["seq"]: c for c in typed(t, [C.REPORT_CREATE])}.items():
        want = "malformed" if c["malformed"] else (
            "invalid" if c["report_type"] == "" or len(c["report_type"]) > 64 else None)
        assert outcomes[seq]["reason"] == want
    recent = exports.recent_reports(t).collect()
    accepted = sorted((s for s, o in outcomes.items() if o["accepted"]), reverse=True)[:200]
    assert [r["seq"] for r in recent] == accepted
    assert all(r["payload"] is None for r in recent)
