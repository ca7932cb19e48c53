"""Owed ticket money, merged passengers and expired bookings, against plain one-row-at-a-time versions."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from seatledger.plans import accounting, duplicates, inventory
from tests.test_edge_cases import T0, base_rows, make_tables


def rows(df):
    return [r.asDict() for r in df.collect()]


def test_owed_money_equals_its_definition(tables):
    month = lambda time: (time.year, time.month)
    flights = {f["id"]: f for f in rows(tables.flights)}
    bookings = {b["id"]: flights[b["flight_id"]] for b in rows(tables.bookings)}
    sales = {s["id"]: s for s in rows(tables.ticket_sales)}
    money = [(bookings[s["booking_id"]], month(s["created_at"]), s["amount"]) for s in sales.values()] + [
        (bookings[sales[r["sale_id"]]["booking_id"]], month(r["created_at"]), -r["amount"]) for r in rows(tables.refunds)]
    done = {f["id"]: month(f["completed_at"]) for f in flights.values() if f["is_completed"] and f["completed_at"]}
    last = max([m for _, m, _ in money] + list(done.values()))
    got, closed = defaultdict(list), defaultdict(Decimal)
    for r in sorted(rows(accounting.unearned_revenue(tables)), key=lambda r: r["month"]):
        own = [(f, m, a) for f, m, a in money if f["airline_id"] == r["airline_id"]]
        now = month(r["month"])
        owed = sum((a for f, m, a in own if m <= now and not done.get(f["id"], (9999, 1)) <= now), Decimal(0))
        assert r["sold"] == sum(a for _, m, a in own if m == now and a > 0)
        assert r["refunded"] == -sum(a for _, m, a in own if m == now and a < 0)
        assert (r["opening"], r["closing"]) == (closed[r["airline_id"]], owed)
        assert r["earned"] == r["opening"] + r["sold"] - r["refunded"] - r["closing"]
        closed[r["airline_id"]] = owed
        got[r["airline_id"]].append(now)
    first = {}
    for f, m, _ in money:
        first[f["airline_id"]] = min(m, first.get(f["airline_id"], m))
    number = lambda m: m[0] * 12 + m[1]
    assert {a: [number(m) for m in months] for a, months in got.items()} == {
        a: list(range(number(m), number(last) + 1)) for a, m in first.items()}


def test_a_refund_after_completion_is_taken_from_earned_money(spark):
    data = base_rows(completed=True)
    data["flights"][0]["completed_at"] = dt.datetime(2026, 3, 31, 23, 59, 59)
    data |= dict(bookings=[{"id": 1, "passenger_id": 1, "flight_id": 1, "created_at": T0}],
                 ticket_sales=[{"id": 1, "booking_id": 1, "amount": Decimal("100.00"), "created_at": dt.datetime(2026, 2, 28, 23)}],
                 refunds=[{"id": 1, "sale_id": 1, "amount": Decimal("30.00"), "created_at": dt.datetime(2026, 5, 1)}])
    got = [tuple(map(int, list(r)[3:])) for r in accounting.unearned_revenue(make_tables(spark, **data)).orderBy("month").collect()]
    assert got == [(0, 100, 0, 0, 100), (100, 0, 0, 100, 0), (0, 0, 0, 0, 0), (0, 0, 30, -30, 0)]


def test_merged_person_keeps_bookings_and_first_usable_values(spark):
    data = base_rows()
    passenger = lambda id, passport, last, phone, name="Ann Lee": {
        "id": id, "full_name": name, "passport": passport, "last_name": last, "contact_number": phone}
    data["passengers"] = [passenger(1, "AUTO-LINK-7", "", "+1 55"), passenger(2, "GOOGLE-9", "Lee", "1 5 5"),
                          passenger(3, "PK 5", "Leigh", "155", "ann lee"), passenger(4, "AUTO-LINK-8", "", "N/A", "Bo")]
    user = lambda id, passenger_id: {"id": id, "email": f"u{id}@x", "role": "customer", "passenger_id": passenger_id, "created_at": T0}
    data["users"] = [user(5, 3), user(6, 2), user(7, None), user(8, 99)]
    data["bookings"] = [{"id": n, "passenger_id": p, "flight_id": 1, "created_at": T0} for n, p in enumerate((1, 2, 3, 3, 4, 99), 1)]
    change = duplicates.merge_duplicate_passengers(make_tables(spark, **data))
    assert sorted(tuple(r) for r in change.outcomes.collect()) == [
        (1, "Ann Lee", "PK 5", "Lee", "+1 55", 2, 4, 5), (4, "Bo", "AUTO-LINK-8", "", "N/A", 0, 1, None)]
    assert {r["id"]: r["passenger_id"] for r in change.tables.users.collect()} == {5: 1, 6: None, 7: None, 8: 99}
    assert [r["passenger_id"] for r in change.tables.bookings.orderBy("id").collect()] == [1, 1, 1, 1, 4, 99]
    assert sorted(tuple(r) for r in change.decisions.collect()) == [(2, 1), (3, 1)]
    assert [r["id"] for r in change.tables.passengers.orderBy("id").collect()] == [1, 4]


def expired_one_by_one(t, latest):
    """Counts per flight, units and counters after the clean-up, one booking at a time."""
    sales = {s["booking_id"]: s for s in rows(t.ticket_sales)}
    back = defaultdict(list)
    for r in rows(t.refunds):
        back[r["sale_id"]].append(r["amount"])
    full = {b for b, s in sales.items() if back[s["id"]] and sum(back[s["id"]]) >= s["amount"]}
    counts = {f["id"]: Counter() for f in rows(t.flights)}
    bookings, gone = {b["id"]: b for b in rows(t.bookings)}, set()
    for b in list(bookings.values()):
        if b["id"] not in sales and b["created_at"] <= latest:
            gone.add(b["id"])
            del bookings[b["id"]]
            counts[b["flight_id"]]["expired"] += 1
    units = {u["id"]: [u["flight_id"], u["status"], u["booking_id"]] for u in rows(t.seat_units)}
    for u in units.values():
        if u[2] in gone:
            u[1:] = ["available", None]
            counts[u[0]]["freed"] += 1
    pointed = {u[2] for u in units.values()}
    free = defaultdict(list)
    for id in sorted(units, reverse=True):
        if units[id][1:] == ["available", None]:
            free[units[id][0]].append(id)
    for id in sorted(bookings, key=lambda id: (id not in sales, id)):
        flight = bookings[id]["flight_id"]
        if id in pointed or id in full:
            continue
        if free[flight]:
            units[free[flight].pop()][1:] = ["sold" if id in sales else "held", id]
            counts[flight]["seated"] += 1
        else:
            counts[flight]["waiting"] += 1
    counters = {s["flight_id"]: min(s["total_seats"], max(0, s["available_seats"] + counts[s["flight_id"]]["freed"]
                                                         - counts[s["flight_id"]]["seated"])) for s in rows(t.seats)}
    return {f: (c["expired"], c["freed"], c["seated"], c["waiting"], counters.get(f)) for f, c in counts.items()}, units


def test_expired_bookings_equal_a_plain_replay_and_expire_once(tables):
    # Few units are left, so that some bookings have to wait.
    t = tables.with_tables(seat_units=tables.seat_units.filter("booking_id IS NOT NULL OR id % 40 = 0"))
    change = inventory.expire_unpaid_bookings(t, "2026-03-01T00:00:00Z", 3)
    want, units = expired_one_by_one(t, dt.datetime(2026, 2, 26))
    got = {r["flight_id"]: tuple(r)[1:] for r in change.outcomes.collect()}
    assert got == want and any(r[3] for r in want.values())
    assert {u["id"]: [u["flight_id"], u["status"], u["booking_id"]] for u in rows(change.tables.seat_units)} == units
    again = inventory.expire_unpaid_bookings(change.tables, "2026-03-01T00:00:00Z", 3).outcomes
    assert again.agg(F.sum("expired"), F.sum("freed"), F.sum("seated")).first() == (0, 0, 0)
