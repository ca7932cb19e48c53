"""Boundary cases on small tables built in the test (all rows are made up for the test)."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from seatledger.functions.timerange import BadBound
from seatledger.operators.ranking import rank_within, running_max_before, running_total
from seatledger.plans import exports, identity, inventory, lifecycle, reports, views
from seatledger.plans.identity import next_event_at_or_after
from seatledger.schema import SCHEMAS, STORED_TABLES
from seatledger.sources import commands as C
from seatledger.tables import Tables

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def at(minutes: int) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def make_tables(spark, **rows) -> Tables:
    frames = {}
    for name in STORED_TABLES:
        schema = SCHEMAS[name]
        data = rows.get(name, [])
        frames[name] = spark.createDataFrame(
            [tuple(r.get(f.name) for f in schema.fields) for r in data], schema)
    return Tables(None, **frames)


def request(seq, route, body=None, actor=1, target=None, minute=None):
    return {"seq": seq, "ts": at(seq if minute is None else minute), "route": route,
            "actor_user_id": actor, "target_id": target,
            "body": None if body is None else json.dumps(body)}


def base_rows(seats=1, units=1, price="100.00", completed=False):
    return dict(
        airlines=[{"id": 1, "name": "Test Air", "code": "TA1"}],
        tariffs=[{"id": 1, "name": "Economy", "price": Decimal(price)}],
        flights=[{"id": 1, "flight_number": "TA100", "airline_id": 1, "tariff_id": 1, "origin": "A",
                  "destination": "B", "departure_time": None, "arrival_time": None,
                  "is_completed": completed, "completed_at": None}],
        passengers=[{"id": p, "full_name": f"P{p}", "passport": f"X{p}", "last_name": "",
                     "contact_number": "N/A"} for p in (1, 2, 3)],
        users=[{"id": u, "email": f"u{u}@x", "role": "customer", "passenger_id": u,
                "created_at": T0} for u in (1, 2, 3)],
        seats=[{"id": 1, "flight_id": 1, "total_seats": seats, "available_seats": seats}],
        seat_units=[{"id": n, "flight_id": 1, "seat_no": "S%03d" % n, "status": "available",
                     "booking_id": None, "created_at": T0} for n in range(1, units + 1)],
    )


def outcomes(change):
    return {r["seq"]: r.asDict() for r in change.outcomes.collect()}


def test_refund_cap_is_a_fold(spark):
    rows = base_rows()
    rows.update(
        bookings=[{"id": 1, "passenger_id": 1, "flight_id": 1, "created_at": T0}],
        ticket_sales=[{"id": 10, "booking_id": 1, "amount": Decimal("100.00"), "created_at": T0}],
    )
    rows["seat_units"][0].update(status="sold", booking_id=1)
    rows["api_requests"] = [request(i + 1, C.REFUND, {"sale_id": 10, "amount": a})
                            for i, a in enumerate([60, 50, 40, 0])]
    change = lifecycle.apply_refunds(make_tables(spark, **rows))
    got = outcomes(change)
    assert [got[s]["reason"] for s in (1, 2, 3, 4)] == [None, "exceeds_sale", None, None]
    assert [got[s]["seat_freed"] for s in (1, 2, 3, 4)] == [False, False, True, False]
    seats = change.tables.seats.collect()[0]
    assert seats["available_seats"] == 1
    unit = change.tables.seat_units.collect()[0]
    assert unit["status"] == "available" and unit["booking_id"] is None


def test_refund_cents_are_exact(spark):
    rows = base_rows(price="0.30")
    rows.update(
        bookings=[{"id": 1, "passenger_id": 1, "flight_id": 1, "created_at": T0}],
        ticket_sales=[{"id": 10, "booking_id": 1, "amount": Decimal("0.30"), "created_at": T0}],
        api_requests=[request(1, C.REFUND, {"sale_id": 10, "amount": 0.10}),
                      request(2, C.REFUND, {"sale_id": 10, "amount": 0.20})],
    )
    rows["seat_units"][0].update(status="sold", booking_id=1)
    got = outcomes(lifecycle.apply_refunds(make_tables(spark, **rows)))
    assert got[1]["accepted"] and got[2]["accepted"] and got[2]["seat_freed"]


def test_customer_refund_guards(spark):
    rows = base_rows(completed=True)
    rows.update(
        bookings=[{"id": 1, "passenger_id": 1, "flight_id": 1, "created_at": T0}],
        ticket_sales=[{"id": 10, "booking_id": 1, "amount": Decimal("100.00"), "created_at": T0}],
        api_requests=[request(1, C.REFUND, {"sale_id": 10, "amount": 5}),
                      request(2, C.CUSTOMER_REFUND, {"amount": 5}, actor=1, target=10),
                      request(3, C.CUSTOMER_REFUND, {"amount": 5}, actor=2, target=10)],
    )
    t = make_tables(spark, **rows)
    assert outcomes(lifecycle.apply_refunds(t))[1]["accepted"]
    got = outcomes(lifecycle.apply_customer_refunds(t))
    assert got[2]["reason"] == "flight_completed" and got[3]["reason"] == "not_owner"


def test_allocation_limits(spark):
    rows = base_rows(seats=2, units=3)
    rows["api_requests"] = [request(1, C.BOOK, {"passenger_id": 99, "flight_id": 1})] + [
        request(s, C.BOOK, {"passenger_id": 1, "flight_id": 1}) for s in (2, 3, 4)]
    change = lifecycle.allocate_seats(make_tables(spark, **rows))
    got = outcomes(change)
    assert [got[s]["reason"] for s in (1, 2, 3, 4)] == ["unknown_passenger", None, None, "sold_out"]
    assert [got[s]["seat_no"] for s in (2, 3)] == ["S001", "S002"]
    assert change.tables.seats.collect()[0]["available_seats"] == 0


def test_customer_booking_repairs_missing_units(spark):
    rows = base_rows(seats=3, units=1)
    rows["seat_units"][0].update(status="held", booking_id=7)
    rows["api_requests"] = [request(s, C.CUSTOMER_BOOK, {"flight_id": 1}, actor=1) for s in (1, 2, 3)]
    change = lifecycle.book_for_customers(make_tables(spark, **rows))
    got = outcomes(change)
    assert [got[s]["seat_no"] for s in (1, 2, 3)] == ["S002", "S003", None]
    assert got[3]["reason"] == "no_unit"


def test_first_user_is_admin(spark):
    rows = {"api_requests": [request(s, C.REGISTER, {"email": e, "name": "", "lastname": "L",
                                                      "contact_number": ""}, actor=None)
                             for s, e in [(1, "a@x"), (2, "a@x"), (3, "b@x"), (4, "A@x")]]}
    change = identity.register_users(make_tables(spark, **rows))
    got = outcomes(change)
    assert [got[s]["role"] for s in (1, 2, 3, 4)] == ["admin", None, "customer", "customer"]
    assert got[2]["reason"] == "email_taken"
    passengers = {r["full_name"]: r for r in change.tables.passengers.collect()}
    assert passengers["a@x"]["contact_number"] == "N/A"
    assert passengers["a@x"]["passport"] == f"AUTO-{got[1]['user_id']}"


def test_token_audit_labels(spark):
    # made-up token texts for the test
    def digest(text):
        return bytearray(hashlib.sha256(text.encode()).digest())

    rows = {
        "users": [{"id": 1, "email": "u@x", "role": "customer", "passenger_id": None, "created_at": T0}],
        "refresh_tokens": [
            {"id": 1, "user_id": 1, "token_hash": digest("tok-a"), "expires_at": at(100),
             "revoked_at": None, "created_at": at(0)},
            {"id": 2, "user_id": 1, "token_hash": digest("tok-b"), "expires_at": at(5),
             "revoked_at": None, "created_at": at(0)},
            {"id": 3, "user_id": 1, "token_hash": digest("tok-c"), "expires_at": at(100),
             "revoked_at": None, "created_at": at(0)},
        ],
        "api_requests": [
            request(1, C.TOKEN_REFRESH, {"refresh_token": "tok-a"}, actor=None, minute=1),
            request(2, C.TOKEN_REFRESH, {"refresh_token": "tok-a"}, actor=None, minute=2),
            request(3, C.TOKEN_REFRESH, {"refresh_token": "tok-b"}, actor=None, minute=5),
            request(4, C.LOGOUT, None, actor=1, minute=6),
            request(5, C.TOKEN_REFRESH, {"refresh_token": "tok-c"}, actor=None, minute=7),
            request(6, C.TOKEN_REFRESH, {"refresh_token": "nope"}, actor=None, minute=8),
            request(7, C.TOKEN_REFRESH, {"refresh_token": ""}, actor=None, minute=9),
        ],
    }
    got = {r["seq"]: r["label"] for r in identity.audit_token_use(make_tables(spark, **rows)).collect()}
    assert got == {1: "accepted", 2: "replayed", 3: "expired", 5: "revoked", 6: "unknown",
                   7: "malformed"}


def test_seat_labels_are_not_cut(spark):
    seats = spark.createDataFrame([(1, 1, 0, 0), (2, 2, 1000, 1000)], SCHEMAS["seats"])
    units = inventory.generate_seat_units(seats).collect()
    assert len(units) == 1000 and {u["flight_id"] for u in units} == {2}
    by_label = {u["seat_no"]: u["unit_id"] for u in units}
    assert "S1000" in by_label and "S999" in by_label and "S001" in by_label
    assert by_label["S1000"] > by_label["S999"] > by_label["S001"]


def test_backfill_gives_distinct_seats(spark):
    rows = base_rows(units=3)
    rows["bookings"] = [{"id": b, "passenger_id": 1, "flight_id": 1, "created_at": T0} for b in (5, 6)]
    got = inventory.assign_missing_seats(make_tables(spark, **rows)).outcomes.collect()
    assert sorted((r["booking_id"], r["seat_no"]) for r in got) == [(5, "S001"), (6, "S002")]


def test_notification_limit_and_order(spark):
    rows = base_rows()
    rows["bookings"] = [{"id": 1, "passenger_id": 1, "flight_id": 1, "created_at": T0}]
    rows["ticket_sales"] = [{"id": 1, "booking_id": 1, "amount": Decimal("100.00"), "created_at": at(0)}]
    rows["refunds"] = [{"id": r, "sale_id": 1, "amount": Decimal("0.00"), "created_at": at(r)}
                       for r in range(1, 201)]
    got = views.recent_notifications(make_tables(spark, **rows)).collect()
    assert len(got) == 200 and all(r["kind"] == "refund" for r in got)
    assert got[0]["source_id"] == 200


def test_inclusive_bounds_and_bad_text(spark):
    rows = base_rows()
    rows["ticket_sales"] = [{"id": i, "booking_id": i, "amount": Decimal("1.00"), "created_at": at(i)}
                            for i in range(5)]
    t = make_tables(spark, **rows)
    got = reports.sales_summary(t, "2026-03-01T12:01:00Z", "2026-03-01T12:03:00Z").collect()[0]
    assert got["sales_count"] == 3 and got["sales_sum"] == Decimal("3.00")
    empty = reports.sales_summary(t, "2026-03-02T00:00:00Z", "2026-03-01T00:00:00Z").collect()[0]
    assert empty["sales_count"] == 0 and empty["sales_sum"] == Decimal("0.00")
    with pytest.raises(BadBound):
        reports.sales_summary(t, "2026-03-01")
    with pytest.raises(BadBound):
        exports.generate_report(t, "sales-by-airline", "yesterday", as_of=T0)


def test_snapshot_payload(spark):
    rows = base_rows()
    rows["bookings"] = [{"id": 1, "passenger_id": 1, "flight_id": 1, "created_at": T0}]
    rows["ticket_sales"] = [{"id": 1, "booking_id": 1, "amount": Decimal("0.00"), "created_at": T0}]
    snap = exports.snapshot_report(make_tables(spark, **rows), "sales-by-airline", as_of=T0).outcomes
    payload = json.loads(snap.collect()[0]["payload"])
    assert payload == {"type": "sales-by-airline", "range": {"from": None, "to": None},
                       "rows": [{"airline_code": "TA1", "sales_count": 1, "sum_amount": "0.00"}]}
    empty = exports.snapshot_report(make_tables(spark, **base_rows()), "sales-by-airline", as_of=T0)
    assert json.loads(empty.outcomes.collect()[0]["payload"])["rows"] == []


def test_running_helpers_match_brute_force(spark):
    rnd = random.Random(7)
    data = [(rnd.choice([1, 1, 1, 2, 3]), s, rnd.randint(0, 9)) for s in range(1, 400)]
    df = spark.createDataFrame(data, "k long, seq long, v long")
    ranked = {r["seq"]: r["rank"] for r in rank_within(df, ["k"], "seq", width=16).collect()}
    totals = {r["seq"]: r["before"] for r in
              running_total(df, ["k"], "seq", "before", F.col("v"), inclusive=False, width=16).collect()}
    maxima = {r["seq"]: r["m"] for r in running_max_before(df, "seq", "v", "m", width=16).collect()}
    for k, s, v in data:
        earlier = [(s2, v2) for k2, s2, v2 in data if k2 == k and s2 < s]
        assert ranked[s] == len(earlier) + 1
        assert totals[s] == sum(v2 for _, v2 in earlier)
        before = [v2 for _, s2, v2 in data if s2 < s]
        assert maxima[s] == (max(before) if before else None)


def test_next_event_lookup_matches_brute_force(spark):
    rnd = random.Random(3)
    probes = [(i, rnd.choice([1, 2]), T0 + dt.timedelta(hours=rnd.randint(0, 96))) for i in range(60)]
    events = [(rnd.choice([1, 2]), T0 + dt.timedelta(hours=rnd.randint(0, 96))) for _ in range(40)]
    events.append((1, probes[0][2]))
    p = spark.createDataFrame(probes, "id long, k long, t timestamp")
    e = spark.createDataFrame(events, "k long, et timestamp")
    got = {r["id"]: r["nxt"] for r in next_event_at_or_after(p, e, "k", "t", "et", "nxt", "id").collect()}
    for i, k, t in probes:
        later = [et for k2, et in events if k2 == k and et >= t]
        assert got[i] == (min(later) if later else None)
