"""Runnable jobs: each takes a session and the folder holding the stored tables.

A job loads the tables with their declared schemas and runs one operator with
its default parameters.  Operators themselves take DataFrames, so callers with
other parameters use the operator modules directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatledger.plans import (accounting, anonymize, duplicates, exports, identity, inventory, lifecycle, maintenance, planning,
                              quality, reports, request_log, requests, ticket_log, versions, views)
from seatledger.session import materialize, scratch_folder, stored
from seatledger.sources import commands, parquet
from seatledger.streaming import feeds
from seatledger.tables import Change, load_tables


def _stored(spark: SparkSession, change: Change) -> DataFrame:
    """Write what a batch decided and changed to a new folder, and return its outcomes from there."""
    return exports.store_change(spark, change, scratch_folder(spark, "batch"))


# ------------------------------------------------------------------ reports

def sales_summary(spark: SparkSession, path: str) -> DataFrame:
    return reports.sales_summary(load_tables(spark, path))


def sales_in_range(spark: SparkSession, path: str) -> DataFrame:
    return reports.sales_in_range(load_tables(spark, path))


def sales_by_airline(spark: SparkSession, path: str) -> DataFrame:
    return reports.sales_by_airline(load_tables(spark, path))


def sales_by_flight(spark: SparkSession, path: str) -> DataFrame:
    return reports.sales_by_flight(load_tables(spark, path))


def seat_status_counts(spark: SparkSession, path: str) -> DataFrame:
    return reports.seat_status_counts(load_tables(spark, path))


def flight_occupancy(spark: SparkSession, path: str) -> DataFrame:
    return reports.flight_occupancy(load_tables(spark, path))


def refunded_totals(spark: SparkSession, path: str) -> DataFrame:
    return reports.refunded_totals(load_tables(spark, path))


def latest_refund(spark: SparkSession, path: str) -> DataFrame:
    return reports.latest_refund(load_tables(spark, path))


# ------------------------------------------------------------------ views

def list_airlines(spark: SparkSession, path: str) -> DataFrame:
    return views.list_airlines(load_tables(spark, path))


def list_tariffs(spark: SparkSession, path: str) -> DataFrame:
    return views.list_tariffs(load_tables(spark, path))


def list_passengers(spark: SparkSession, path: str) -> DataFrame:
    return views.list_passengers(load_tables(spark, path))


def list_users(spark: SparkSession, path: str) -> DataFrame:
    return views.list_users(load_tables(spark, path))


def list_sales(spark: SparkSession, path: str) -> DataFrame:
    return views.list_sales(load_tables(spark, path))


def list_refunds(spark: SparkSession, path: str) -> DataFrame:
    return views.list_refunds(load_tables(spark, path))


def flight_status_board(spark: SparkSession, path: str) -> DataFrame:
    return views.flight_status_board(load_tables(spark, path))


def flight_catalog(spark: SparkSession, path: str) -> DataFrame:
    return views.flight_catalog(load_tables(spark, path))


def bookable_flights(spark: SparkSession, path: str) -> DataFrame:
    return views.bookable_flights(load_tables(spark, path))


def booking_ledger(spark: SparkSession, path: str) -> DataFrame:
    return views.booking_ledger(load_tables(spark, path))


def passenger_bookings(spark: SparkSession, path: str) -> DataFrame:
    return views.passenger_bookings(load_tables(spark, path))


def cart_items(spark: SparkSession, path: str) -> DataFrame:
    return views.cart_items(load_tables(spark, path))


def cart_totals(spark: SparkSession, path: str) -> DataFrame:
    return views.cart_totals(load_tables(spark, path))


def refundable_tickets(spark: SparkSession, path: str) -> DataFrame:
    return views.refundable_tickets(load_tables(spark, path))


def flag_paid_bookings(spark: SparkSession, path: str) -> DataFrame:
    return views.flag_paid_bookings(load_tables(spark, path))


def unseated_bookings(spark: SparkSession, path: str) -> DataFrame:
    return views.unseated_bookings(load_tables(spark, path))


def price_bookings(spark: SparkSession, path: str) -> DataFrame:
    return views.price_bookings(load_tables(spark, path))


def sale_context(spark: SparkSession, path: str) -> DataFrame:
    return views.sale_context(load_tables(spark, path))


def user_profiles(spark: SparkSession, path: str) -> DataFrame:
    return views.user_profiles(load_tables(spark, path))


def sales_history(spark: SparkSession, path: str) -> DataFrame:
    return views.sales_history(load_tables(spark, path))


def refund_history(spark: SparkSession, path: str) -> DataFrame:
    return views.refund_history(load_tables(spark, path))


def profile_documents(spark: SparkSession, path: str) -> DataFrame:
    return views.profile_documents(load_tables(spark, path))


def derive_notifications(spark: SparkSession, path: str) -> DataFrame:
    return views.derive_notifications(load_tables(spark, path))


def recent_notifications(spark: SparkSession, path: str) -> DataFrame:
    return views.recent_notifications(load_tables(spark, path))


def earliest_rows(spark: SparkSession, path: str) -> DataFrame:
    return views.earliest_rows(load_tables(spark, path), "bookings", 100)


def first_free_seats(spark: SparkSession, path: str) -> DataFrame:
    return views.first_free_seats(load_tables(spark, path), 1)


# ------------------------------------------------------------------ requests

def read_commands(spark: SparkSession, path: str) -> DataFrame:
    typed = materialize(commands.typed_log(load_tables(spark, path).api_requests))
    commands.write_commands(typed, scratch_folder(spark, "commands"))
    return commands.lifecycle_fields(typed)


# ------------------------------------------------------------------ inventory

def generate_seat_units(spark: SparkSession, path: str) -> DataFrame:
    return inventory.generate_seat_units(load_tables(spark, path).seats)


def repair_inventory(spark: SparkSession, path: str) -> DataFrame:
    return _stored(spark, inventory.repair_inventory(load_tables(spark, path)))


def reconcile_seat_counters(spark: SparkSession, path: str) -> DataFrame:
    return inventory.reconcile_seat_counters(load_tables(spark, path))


def sync_sold_status(spark: SparkSession, path: str) -> DataFrame:
    return inventory.sync_sold_status(load_tables(spark, path))


def release_refunded_seats(spark: SparkSession, path: str) -> DataFrame:
    return _stored(spark, inventory.release_refunded_seats(load_tables(spark, path)))


def assign_missing_seats(spark: SparkSession, path: str) -> DataFrame:
    return _stored(spark, inventory.assign_missing_seats(load_tables(spark, path)))


def expire_unpaid_bookings(spark: SparkSession, path: str) -> DataFrame:
    change, folder = inventory.expire_unpaid_bookings(load_tables(spark, path)), scratch_folder(spark, "expired")
    change.decisions.write.parquet(f"{folder}/removed_bookings")
    change.seat_events.write.parquet(f"{folder}/seated_bookings")
    return exports.store_change(spark, change, folder)


def seat_inventory_audit(spark: SparkSession, path: str) -> DataFrame:
    return inventory.seat_inventory_audit(load_tables(spark, path))


# ------------------------------------------------------------------ lifecycle

def allocate_seats(spark: SparkSession, path: str) -> DataFrame:
    return _stored(spark, lifecycle.allocate_seats(load_tables(spark, path)))


def book_for_customers(spark: SparkSession, path: str) -> DataFrame:
    return _stored(spark, lifecycle.book_for_customers(load_tables(spark, path)))


def pay_bookings(spark: SparkSession, path: str) -> DataFrame:
    return _stored(spark, lifecycle.pay_bookings(load_tables(spark, path)))


def pay_carts(spark: SparkSession, path: str) -> DataFrame:
    return _stored(spark, lifecycle.pay_carts(load_tables(spark, path)))


def cancel_bookings(spark: SparkSession, path: str) -> DataFrame:
    return _stored(spark, lifecycle.cancel_bookings(load_tables(spark, path)))


def apply_refunds(spark: SparkSession, path: str) -> DataFrame:
    return _stored(spark, lifecycle.apply_refunds(load_tables(spark, path)))


def apply_customer_refunds(spark: SparkSession, path: str) -> DataFrame:
    return _stored(spark, lifecycle.apply_customer_refunds(load_tables(spark, path)))


def refund_amounts(spark: SparkSession, path: str) -> DataFrame:
    return lifecycle.refund_amounts(load_tables(spark, path))


def apply_ticket_log(spark: SparkSession, path: str) -> DataFrame:
    return _stored(spark, ticket_log.apply_ticket_log(load_tables(spark, path)))


def replay_request_log(spark: SparkSession, path: str) -> DataFrame:
    return _stored(spark, request_log.replay_request_log(load_tables(spark, path)))


# ------------------------------------------------------------------ request log

def request_log_profile(spark: SparkSession, path: str) -> DataFrame:
    return requests.request_log_profile(load_tables(spark, path))


def screen_commands(spark: SparkSession, path: str) -> DataFrame:
    return requests.screen_commands(load_tables(spark, path))


def union_batches(spark: SparkSession, path: str) -> DataFrame:
    return requests.union_batches(load_tables(spark, path))


def assign_ids(spark: SparkSession, path: str) -> DataFrame:
    return requests.assign_ids(load_tables(spark, path))


def insert_if_absent(spark: SparkSession, path: str) -> DataFrame:
    return requests.insert_if_absent(load_tables(spark, path))


# ------------------------------------------------------------------ identity

def register_users(spark: SparkSession, path: str) -> DataFrame:
    return _stored(spark, identity.register_users(load_tables(spark, path)))


def link_missing_passengers(spark: SparkSession, path: str) -> DataFrame:
    return _stored(spark, identity.link_missing_passengers(load_tables(spark, path)))


def resolve_identities(spark: SparkSession, path: str) -> DataFrame:
    return _stored(spark, identity.resolve_identities(load_tables(spark, path)))


def audit_token_use(spark: SparkSession, path: str) -> DataFrame:
    return identity.audit_token_use(load_tables(spark, path))


# ------------------------------------------------------------------ maintenance

def insert_rows(spark: SparkSession, path: str) -> DataFrame:
    return _stored(spark, maintenance.insert_rows(load_tables(spark, path)))


def update_rows(spark: SparkSession, path: str) -> DataFrame:
    return _stored(spark, maintenance.update_rows(load_tables(spark, path)))


def delete_rows(spark: SparkSession, path: str) -> DataFrame:
    return _stored(spark, maintenance.delete_rows(load_tables(spark, path)))


def create_flights(spark: SparkSession, path: str) -> DataFrame:
    return _stored(spark, maintenance.create_flights(load_tables(spark, path)))


def patch_flights(spark: SparkSession, path: str) -> DataFrame:
    return _stored(spark, maintenance.patch_flights(load_tables(spark, path)))


def set_flights_completed(spark: SparkSession, path: str) -> DataFrame:
    return _stored(spark, maintenance.set_flights_completed(load_tables(spark, path)))


def set_roles(spark: SparkSession, path: str) -> DataFrame:
    return _stored(spark, maintenance.set_roles(load_tables(spark, path)))


def update_profiles(spark: SparkSession, path: str) -> DataFrame:
    return _stored(spark, maintenance.update_profiles(load_tables(spark, path)))


# ------------------------------------------------------------------ quality and loading

def validate_rows(spark: SparkSession, path: str) -> DataFrame:
    return quality.validate_rows(load_tables(spark, path), "flights")


def _written(spark: SparkSession, rows: DataFrame, label: str) -> DataFrame:
    """Write rows to a new folder and return them from there."""
    folder = scratch_folder(spark, label)
    rows.write.parquet(folder)
    return spark.read.parquet(folder)


def check_constraints(spark: SparkSession, path: str) -> DataFrame:
    return _written(spark, quality.check_constraints(load_tables(spark, path)), "violations")


def audit_tickets(spark: SparkSession, path: str) -> DataFrame:
    return _written(spark, inventory.audit_tickets(load_tables(spark, path)), "ticket-problems")


def load_tables_job(spark: SparkSession, path: str) -> DataFrame:
    return quality.load_tables(spark, path, scratch_folder(spark, "daily-load"))


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return parquet.read_table(spark, path, "bookings")


# ------------------------------------------------------------------ exports and reports

def _log_end(t) -> object:
    """The time of the last request, used as the as-of time of report snapshots."""
    return t.api_requests.agg(F.max("ts").alias("end")).first()["end"]


def export_json(spark: SparkSession, path: str) -> DataFrame:
    documents = exports.export_json(load_tables(spark, path))
    exports.write_json(documents, scratch_folder(spark, "catalogue-json"))
    return documents


def write_tables(spark: SparkSession, path: str) -> DataFrame:
    change = ticket_log.apply_ticket_log(load_tables(spark, path))
    return exports.write_tables(spark, change, scratch_folder(spark, "ticket-log"),
                                ["bookings", "seat_units", "seats", "ticket_sales", "refunds"])


def diff_versions(spark: SparkSession, path: str) -> DataFrame:
    """What the ticket log changes in the stored tables."""
    t, folder = load_tables(spark, path), scratch_folder(spark, "ticket-log")
    exports.write_tables(spark, ticket_log.apply_ticket_log(t), folder, versions.TICKET_TABLES)
    return versions.diff_versions(spark, t, load_tables(spark, folder), f"{folder}/changes")


def snapshot_report(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return _stored(spark, exports.snapshot_report(t, "sales-by-airline", as_of=_log_end(t)))


def _report(spark: SparkSession, path: str, report_type: str) -> DataFrame:
    """Save the report's snapshot and return its rows in their own order."""
    t = load_tables(spark, path)
    change = exports.generate_report(t, report_type, as_of=_log_end(t))
    _stored(spark, change)
    return change.outcomes


def generate_sales_by_airline_report(spark: SparkSession, path: str) -> DataFrame:
    return _report(spark, path, "sales-by-airline")


def generate_flight_occupancy_report(spark: SparkSession, path: str) -> DataFrame:
    return _report(spark, path, "flight-occupancy")


def register_reports(spark: SparkSession, path: str) -> DataFrame:
    return _stored(spark, exports.register_reports(load_tables(spark, path)))


def recent_reports(spark: SparkSession, path: str) -> DataFrame:
    return exports.recent_reports(load_tables(spark, path))


# ------------------------------------------------------------------ streams

def stream_notifications(spark: SparkSession, path: str) -> DataFrame:
    folder = scratch_folder(spark, "notification-feed")
    feeds.run_notification_feed(spark, path, f"{folder}/feed", f"{folder}/checkpoint")
    return spark.read.parquet(f"{folder}/feed")


def stream_ticket_log(spark: SparkSession, path: str) -> DataFrame:
    folder = scratch_folder(spark, "ticket-log-stream")
    feeds.run_ticket_log(spark, path, path, f"{folder}/state", f"{folder}/outcomes",
                         f"{folder}/checkpoint")
    return feeds.read_outcomes(spark, f"{folder}/outcomes")


def daily_sales(spark: SparkSession, path: str) -> DataFrame:
    return reports.daily_sales(load_tables(spark, path))


def route_occupancy(spark: SparkSession, path: str) -> DataFrame:
    return reports.route_occupancy(load_tables(spark, path))


def refund_rate_by_airline(spark: SparkSession, path: str) -> DataFrame:
    return reports.refund_rate_by_airline(load_tables(spark, path))


# ------------------------------------------------------------------ planning and sharing

def booking_curve(spark: SparkSession, path: str) -> DataFrame:
    return planning.booking_curve(load_tables(spark, path))


def forecast_bookings(spark: SparkSession, path: str) -> DataFrame:
    return planning.forecast_bookings(load_tables(spark, path))


def seat_turnover(spark: SparkSession, path: str) -> DataFrame:
    return ticket_log.seat_turnover(load_tables(spark, path))


def match_duplicate_passengers(spark: SparkSession, path: str) -> DataFrame:
    return duplicates.match_duplicate_passengers(load_tables(spark, path))


def anonymize_extract(spark: SparkSession, path: str) -> DataFrame:
    return anonymize.anonymize_extract(spark, load_tables(spark, path), scratch_folder(spark, "anonymous"))


def merge_duplicate_passengers(spark: SparkSession, path: str) -> DataFrame:
    change, folder = duplicates.merge_duplicate_passengers(load_tables(spark, path)), scratch_folder(spark, "merged")
    change.decisions.write.parquet(f"{folder}/replaced_passengers")
    return exports.store_change(spark, change, folder)


def unearned_revenue(spark: SparkSession, path: str) -> DataFrame:
    return stored(accounting.unearned_revenue(load_tables(spark, path)), "unearned-revenue")
