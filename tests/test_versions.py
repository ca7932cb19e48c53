"""Change feeds between two versions of the tables (the rows are made up for the test)."""

from __future__ import annotations

import tempfile
from decimal import Decimal

from seatledger.operators.changes import changes_between, with_changes
from seatledger.plans.versions import diff_versions
from tests.test_edge_cases import T0, at, make_tables


def sale(id, amount="10.00", booking=None, when=T0):
    return {"id": id, "booking_id": booking or id, "amount": Decimal(amount), "created_at": when}


def unit(id, status, booking=None):
    return {"id": id, "flight_id": 1, "seat_no": f"S{id:03d}", "status": status, "booking_id": booking, "created_at": T0}


def test_feed_counts_changes_and_names_their_columns(spark):
    older = make_tables(spark, ticket_sales=[sale(1), sale(2), sale(3), sale(4)],
                        seat_units=[unit(1, "held", 5), unit(2, "available"), unit(3, "sold")])
    newer = make_tables(spark, ticket_sales=[sale(4, when=at(1)), sale(2, "11.00"), sale(5), sale(1)],
                        seat_units=[unit(1, "available"), unit(2, "Available"), unit(3, "sold")])
    folder = tempfile.mkdtemp(prefix="versions-test-")
    got = {r["table_name"]: tuple(r)[1:] for r in diff_versions(spark, older, newer, f"{folder}/feed").collect()}
    assert got == {"ticket_sales": (1, 1, 2, 1, ["amount", "created_at"]), "seat_units": (0, 0, 2, 1, ["booking_id", "status"]),
                   "bookings": (0, 0, 0, 0, []), "seats": (0, 0, 0, 0, []), "refunds": (0, 0, 0, 0, [])}
    feed = spark.read.parquet(f"{folder}/feed/ticket_sales")
    assert {r["id"]: r["kind"] for r in feed.collect()} == {2: "updated", 3: "deleted", 4: "updated", 5: "inserted"}
    assert sorted(with_changes(older.ticket_sales, feed).collect()) == sorted(newer.ticket_sales.collect())
    assert changes_between(newer.seat_units, newer.seat_units).count() == 0
