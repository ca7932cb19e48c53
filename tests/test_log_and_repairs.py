"""Request-log profile, refund amounts and inventory repair against brute-force versions."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from seatledger.plans import inventory, lifecycle
from seatledger.sources import commands as C
from seatledger.tables import load_tables


def _naive(v):
    return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v


@pytest.mark.parametrize("fraction", [None, 0.2])
def test_refund_amounts(spark, tables, fraction):
    sales = {r["id"]: r["amount"] for r in tables.ticket_sales.collect()}
    cmds = [c for c in C.commands(tables.api_requests, [C.REFUND]).collect() if not c["malformed"]]
    got = {r["seq"]: r for r in lifecycle.refund_amounts(tables, fraction).collect()}
    assert set(got) == {c["seq"] for c in cmds}
    for c in cmds:
        sale = sales.get(c["sale_id"])
        if sale is None:
            want = None
        elif fraction is not None:
            want = (sale * Decimal(str(fraction))).quantize(Decimal("0.01"), ROUND_HALF_UP)
        else:
            want = c["amount"] if c["amount"] > 0 else sale
        assert got[c["seq"]]["amount"] == want
        assert got[c["seq"]]["requested"] == c["amount"]


def test_repair_adds_every_missing_label_once(spark, tables):
    capacities = spark.createDataFrame([(f, 5) for f in range(1, 200)], "flight_id long, total_seats int")
    change = inventory.repair_inventory(tables, capacities)
    units = change.tables.seat_units
    seats = {r["flight_id"]: r for r in change.tables.seats.collect()}
    stored_flights = {r["id"] for r in tables.flights.collect()}
    stored_counters = {r["flight_id"] for r in tables.seats.collect()}
    for fid, r in seats.items():
        if fid not in stored_counters:
            assert fid in stored_flights and r["total_seats"] == r["available_seats"] == 5
    have = {}
    for r in units.collect():
        have.setdefault(r["flight_id"], set()).add(r["seat_no"])
    for fid, r in seats.items():
        assert {"S%03d" % n for n in range(1, r["total_seats"] + 1)} <= have.get(fid, set())
    assert units.count() == units.select("flight_id", "seat_no").distinct().count()
    assert units.select("id").distinct().count() == units.count()
    again = inventory.repair_inventory(change.tables, capacities)
    assert again.outcomes.filter(F.col("is_new")).count() == 0
    assert change.outcomes.filter(~F.col("is_new")).count() == tables.seat_units.count()


def test_linking_twice_adds_nothing(spark, tables):
    from seatledger.plans import identity
    first = identity.link_missing_passengers(tables)
    linked = first.outcomes.filter("linked").count()
    assert first.tables.passengers.count() == tables.passengers.count() + linked
    assert first.tables.users.filter(F.col("passenger_id").isNull()).count() == \
        first.outcomes.filter(~F.col("linked")).count()
    second = identity.link_missing_passengers(first.tables)
    assert second.outcomes.filter("linked").count() == 0
    assert second.tables.passengers.count() == first.tables.passengers.count()
