"""Occupancy and passenger bookings on small tables with rows worked out by hand (all rows are made up)."""

from __future__ import annotations

import json
from decimal import Decimal as D

import pytest

from seatledger.plans import exports, reports, views
from tests.test_edge_cases import T0, at, base_rows, make_tables


@pytest.fixture(scope="module")
def small(spark):
    rows = base_rows(seats=3, units=3, price="120.00")
    rows["flights"] += [rows["flights"][0] | {"id": 2, "flight_number": "TA200", "origin": " a", "destination": "b "},
                        rows["flights"][0] | {"id": 3, "flight_number": "TA300", "airline_id": 9},
                        rows["flights"][0] | {"id": 4, "flight_number": "TA400", "origin": ""}]
    rows["seat_units"][0].update(status="sold", booking_id=1)
    rows["seat_units"][1].update(status="SOLD", booking_id=2)
    rows["bookings"] = [{"id": b, "passenger_id": p, "flight_id": f, "created_at": T0}
                        for b, p, f in ((1, 1, 1), (2, 1, 1), (3, 2, 1), (4, 2, 2))]
    rows["ticket_sales"] = [{"id": s, "booking_id": b, "amount": D(a), "created_at": at(s)}
                            for s, b, a in ((10, 1, "100.00"), (11, 2, "50.50"), (12, 4, "7.00"), (13, 99, "1.00"))]
    rows["refunds"] = [{"id": r, "sale_id": 10, "amount": D(a), "created_at": at(90 - r)}
                       for r, a in ((20, "20.00"), (21, "80.00"))]
    return make_tables(spark, **rows)


def test_occupancy_counts_units_and_sales_apart(small):
    got = [tuple(r) for r in reports.flight_occupancy(small).collect()]
    assert got == [(1, "TA100", "TA1", 3, 1, 0, 1, D("150.50"), 2), (2, "TA200", "TA1", 0, 0, 0, 0, D("7.00"), 1),
                   (4, "TA400", "TA1", 0, 0, 0, 0, D("0.00"), 0)]


def test_occupancy_of_a_range_keeps_flights_without_sales(small):
    got = reports.flight_occupancy(small, "2026-03-01T12:11:00Z", "2026-03-01T12:11:00Z").collect()
    assert [(r["flight_id"], r["revenue_sum"], r["sales_count"]) for r in got] == [
        (1, D("50.50"), 1), (2, D("0.00"), 0), (4, D("0.00"), 0)]


def test_routes_differing_in_case_and_blanks_are_one(small):
    got = [tuple(r) for r in reports.route_occupancy(small).collect()]
    assert got == [("A", "B", 2, 3, 1, 0, 3, D("157.50"))]


@pytest.mark.parametrize("report_type,money,count", [("flight-occupancy", ["150.50", "7.00", "0.00"], 3),
                                                     ("sales-by-airline", ["157.50"], 1)])
def test_snapshots_hold_their_rows_and_store_them_by_report(spark, small, tmp_path, report_type, money, count):
    change = exports.generate_report(small, report_type, as_of=T0, rows_folder=str(tmp_path / "rows"))
    snapshot, = change.tables.reports.collect()
    payload = json.loads(snapshot["payload"])
    assert (payload["type"], payload["range"]) == (report_type, {"from": None, "to": None})
    assert [r.get("revenue_sum", r.get("sum_amount")) for r in payload["rows"]] == money
    assert change.outcomes.count() == count
    assert [r["report_id"] for r in spark.read.parquet(str(tmp_path / "rows")).collect()] == [snapshot["id"]] * count


def test_seat_counts_take_each_status_exactly(small):
    assert [tuple(r) for r in reports.seat_status_counts(small).collect()] == [(1, 1, 0, 1, 3)]


def test_ledger_names_every_booking_newest_first(small):
    got = [tuple(r[c] for c in ("id", "full_name", "flight_number", "seat_no")) for r in views.booking_ledger(small).collect()]
    assert got == [(4, "P2", "TA200", ""), (3, "P2", "TA100", ""), (2, "P1", "TA100", "S002"), (1, "P1", "TA100", "S001")]


def test_passenger_bookings_show_the_refund_with_the_highest_id(small):
    got = views.passenger_bookings(small).collect()
    assert [(r["passenger_id"], r["id"], r["seat_no"], r["sale_id"], r["sale_amount"], r["booking_amount"],
             r["refund_id"], r["refund_amount"]) for r in got] == [
        (1, 2, "S002", 11, D("50.50"), D("120.00"), None, None),
        (1, 1, "S001", 10, D("100.00"), D("120.00"), 21, D("80.00")),
        (2, 4, "", 12, D("7.00"), D("120.00"), None, None),
        (2, 3, "", None, None, D("120.00"), None, None)]
    assert [r["id"] for r in views.passenger_bookings(small, passenger_id=2).collect()] == [4, 3]
