"""The physical plans have the shape the jobs are written for."""

from __future__ import annotations

import contextlib
import io

import pytest

from seatledger.plans import reports, views
from seatledger.sources import commands as C

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonMapInArrow")


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


JVM_ONLY = [reports.sales_summary, reports.sales_by_airline, reports.flight_occupancy,
            reports.refunded_totals, views.passenger_bookings, views.profile_documents,
            views.flight_catalog, views.booking_ledger, views.cart_totals, views.recent_notifications]


@pytest.mark.parametrize("op", JVM_ONLY, ids=[op.__name__ for op in JVM_ONLY])
def test_reports_and_views_stay_in_the_jvm(tables, op):
    text = plan(op(tables))
    assert not any(node in text for node in PYTHON_NODES)
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_range_filter_and_columns_reach_the_scan(tables):
    text = plan(reports.sales_by_airline(tables, "2026-03-01T00:00:00Z", "2026-03-31T23:59:59Z"))
    assert "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at," in text
    assert "ReadSchema: struct<booking_id:bigint,amount:decimal(12,2),created_at:timestamp>" in text


def test_route_filter_reaches_the_log_scan(tables):
    # the batches materialize their typed commands first; that read is where the filter lands
    text = plan(C.commands(tables.api_requests, [C.BOOK]))
    assert "EqualTo(route,POST /api/bookings)" in text or "In(route, [POST /api/bookings])" in text


def test_first_free_seats_limits_before_the_shuffle(tables):
    text = plan(views.first_free_seats(tables, 2))
    assert "WindowGroupLimit" in text and "Partial" in text
