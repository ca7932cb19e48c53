"""Batches as they are written: outcomes, changed tables and notifications read back from the folder."""

from __future__ import annotations

import datetime as dt

from seatledger.plans import exports, identity, lifecycle
from seatledger.session import scratch_folder
from seatledger.sources import commands


def test_payments_are_written_with_numbered_notifications(spark, tables):
    folder = scratch_folder(spark, "test")
    outcomes = exports.store_change(spark, lifecycle.pay_bookings(tables), folder).collect()
    accepted = [r for r in outcomes if r["accepted"]]
    sales = spark.read.parquet(f"{folder}/ticket_sales.parquet")
    notes = spark.read.parquet(f"{folder}/notifications.parquet").collect()
    assert sales.count() == tables.ticket_sales.count() + len(accepted)
    assert len(notes) == len(accepted) == len({n["id"] for n in notes})


def test_sign_ins_write_their_provider_links(spark, tables):
    folder = scratch_folder(spark, "test")
    outcomes = exports.store_change(spark, identity.resolve_identities(tables), folder).collect()
    links = spark.read.parquet(f"{folder}/oauth_accounts.parquet").count()
    assert links == sum(r["outcome"] in ("linked", "created") for r in outcomes)


def test_unlisted_routes_and_impossible_dates(spark):
    # Made-up requests.
    flight = '{"flight_number": "X1", "airline_id": 1, "tariff_id": 1, "departure_time": "2026-02-30T10:00:00Z"}'
    at = dt.datetime(2026, 1, 1)
    rows = [(1, at, "POST /api/vouchers", None, None, '{"code": "A"}'), (2, at, "POST /api/vouchers", None, None, "[]"),
            (3, at, "POST /api/flights", None, None, flight)]
    log = spark.createDataFrame(rows, "seq long, ts timestamp, route string, actor_user_id long, target_id long, body string")
    got = {r["seq"]: r["malformed"] for r in commands.read_commands(log).collect()}
    assert got == {1: False, 2: True, 3: True}
