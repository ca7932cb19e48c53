"""Reports and read views against SQL statements of the same results, run in DuckDB."""

from __future__ import annotations

import pytest

from seatledger.plans import inventory as I
from seatledger.plans import planning as P
from seatledger.plans import reports as R
from seatledger.plans import views as V
from tests.conftest import data_dir
from tests.oracle import assert_same, duck

CASES = [
    ("sales_summary", R.sales_summary, R.SALES_SUMMARY_SQL, False),
    ("sales_in_range", R.sales_in_range, R.SALES_IN_RANGE_SQL, False),
    ("sales_by_flight", R.sales_by_flight, R.SALES_BY_FLIGHT_SQL, False),
    ("sales_by_airline", R.sales_by_airline, R.SALES_BY_AIRLINE_SQL, True),
    ("refunded_totals", R.refunded_totals, R.REFUNDED_TOTALS_SQL, False),
    ("latest_refund", R.latest_refund, R.LATEST_REFUND_SQL, False),
    ("daily_sales", R.daily_sales, R.DAILY_SALES_SQL, True),
    ("refund_rate_by_airline", R.refund_rate_by_airline, R.REFUND_RATE_BY_AIRLINE_SQL, True),
    ("booking_curve", P.booking_curve, P.BOOKING_CURVE_SQL, False),
    ("list_airlines", V.list_airlines, V.LIST_AIRLINES_SQL, True),
    ("list_tariffs", V.list_tariffs, V.LIST_TARIFFS_SQL, True),
    ("list_passengers", V.list_passengers, V.LIST_PASSENGERS_SQL, True),
    ("list_users", V.list_users, V.LIST_USERS_SQL, True),
    ("list_sales", V.list_sales, V.LIST_SALES_SQL, True),
    ("list_refunds", V.list_refunds, V.LIST_REFUNDS_SQL, True),
    ("flight_status_board", V.flight_status_board, V.FLIGHT_STATUS_BOARD_SQL, True),
    ("flight_catalog", V.flight_catalog, V.FLIGHT_CATALOG_SQL, True),
    ("bookable_flights", V.bookable_flights, V.BOOKABLE_FLIGHTS_SQL, True),
    ("cart_items", V.cart_items, V.CART_ITEMS_SQL, False),
    ("cart_totals", V.cart_totals, V.CART_TOTALS_SQL, False),
    ("refundable_tickets", V.refundable_tickets, V.REFUNDABLE_TICKETS_SQL, False),
    ("flag_paid_bookings", V.flag_paid_bookings, V.FLAG_PAID_BOOKINGS_SQL, False),
    ("unseated_bookings", V.unseated_bookings, V.UNSEATED_BOOKINGS_SQL, True),
    ("price_bookings", V.price_bookings, V.PRICE_BOOKINGS_SQL, False),
    ("sale_context", V.sale_context, V.SALE_CONTEXT_SQL, False),
    ("user_profiles", V.user_profiles, V.USER_PROFILES_SQL, False),
    ("sales_history", V.sales_history, V.SALES_HISTORY_SQL, True),
    ("refund_history", V.refund_history, V.REFUND_HISTORY_SQL, True),
    ("derive_notifications", V.derive_notifications, V.DERIVE_NOTIFICATIONS_SQL, False),
    ("recent_notifications", V.recent_notifications, V.RECENT_NOTIFICATIONS_SQL, True),
    ("earliest_rows", lambda t: V.earliest_rows(t, "bookings", 100), V.EARLIEST_BOOKINGS_SQL, True),
    ("first_free_seats", lambda t: V.first_free_seats(t, 1), V.FIRST_FREE_SEATS_SQL, False),
]


@pytest.fixture(scope="module")
def con():
    return duck(data_dir("sf0.01"))


@pytest.mark.parametrize("name,op,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(tables, con, name, op, sql, ordered):
    assert_same(op(tables), con, sql, ordered=ordered)


INVENTORY_CASES = [
    ("reconcile_seat_counters", I.reconcile_seat_counters, I.RECONCILE_SEAT_COUNTERS_SQL),
    ("sync_sold_status", I.sync_sold_status, I.SYNC_SOLD_STATUS_SQL),
    ("release_refunded_seats", lambda t: I.release_refunded_seats(t).outcomes,
     I.RELEASE_REFUNDED_SEATS_SQL),
    ("assign_missing_seats", lambda t: I.assign_missing_seats(t).outcomes, I.ASSIGN_MISSING_SEATS_SQL),
    ("seat_inventory_audit", I.seat_inventory_audit, I.SEAT_INVENTORY_AUDIT_SQL),
    ("audit_tickets", I.audit_tickets, I.AUDIT_TICKETS_SQL),
    ("generate_seat_units", lambda t: I.generate_seat_units(t.seats), I.GENERATE_SEAT_UNITS_SQL),
]


@pytest.mark.parametrize("name,op,sql", INVENTORY_CASES, ids=[c[0] for c in INVENTORY_CASES])
def test_inventory_matches_sql(tables, con, name, op, sql):
    assert_same(op(tables), con, sql)


@pytest.mark.parametrize("scale", ["odd"])
def test_constraints_on_odd_rows(spark, scale):
    from seatledger.plans import quality
    from seatledger.tables import load_tables
    t = load_tables(spark, data_dir(scale))
    assert_same(quality.check_constraints(t), duck(data_dir(scale)), quality.CHECK_CONSTRAINTS_SQL)
    assert_same(quality.validate_rows(t, "flights"), duck(data_dir(scale)), quality.VALIDATE_FLIGHTS_SQL)
