"""Large ids, late rows and odd values keep their exact results (all rows are made up for the test)."""

from __future__ import annotations

import os
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from seatledger.plans import lifecycle
from seatledger.schema import SCHEMAS
from seatledger.sources import commands as C
from seatledger.sources.parquet import SchemaMismatch, read_table
from seatledger.streaming import feeds
from tests.test_edge_cases import T0, at, base_rows, make_tables, request

BIG = 2**53 + 1


def test_cart_lines_at_large_seqs(spark):
    rows = base_rows(seats=3, units=3)
    rows["bookings"] = [{"id": b, "passenger_id": 1, "flight_id": 1, "created_at": T0} for b in (1, 2, 3)]
    first = 2**50
    rows["api_requests"] = [request(first, C.CART_PAY, {"booking_ids": [2, 1, 2]}, minute=1),
                            request(first + 1, C.CART_PAY, {"booking_ids": [1, 3]}, minute=2)]
    change = lifecycle.pay_carts(make_tables(spark, **rows))
    got = [(r["paid_booking_ids"], r["skipped"]) for r in change.outcomes.orderBy("seq").collect()]
    assert got == [([2, 1], 1), ([3], 1)]
    ids = [r["id"] for r in change.tables.ticket_sales.collect()]
    assert len(set(ids)) == 3 and max(ids) <= 6


def test_added_units_carry_the_time_of_the_first_request_that_needs_them(spark):
    rows = base_rows(seats=3, units=0)
    rows["api_requests"] = [request(1, C.CUSTOMER_BOOK, {"flight_id": 1}, minute=30),
                            request(2, C.CUSTOMER_BOOK, {"flight_id": 1}, minute=5)]
    change = lifecycle.book_for_customers(make_tables(spark, **rows))
    assert {r["created_at"] for r in change.tables.seat_units.collect()} == {at(30)}


def test_every_file_of_a_table_is_checked(spark, tmp_path):
    folder = str(tmp_path / "bookings.parquet")
    good = spark.createDataFrame([(1, 1, 1, T0)], SCHEMAS["bookings"])
    good.write.parquet(folder)
    assert read_table(spark, str(tmp_path), "bookings").count() == 1
    good.withColumn("flight_id", F.col("flight_id").cast("int")).write.mode("append").parquet(folder)
    with pytest.raises(SchemaMismatch):
        read_table(spark, str(tmp_path), "bookings")


def store(spark, folder: str, file: str, table: str, rows: list[tuple]) -> None:
    """One file of a table, placed under the name that streams look for."""
    pq.write_table(spark.createDataFrame(rows, SCHEMAS[table]).toArrow(), os.path.join(folder, file))


def test_refunds_find_sales_that_arrive_before_or_after_them(spark, tmp_path):
    folder, sink, checkpoint = (str(tmp_path / name) for name in ("in", "feed", "checkpoint"))
    os.makedirs(folder)
    store(spark, folder, "bookings.parquet", "bookings", [(1, 7, 1, T0), (2, 8, 1, T0)])
    store(spark, folder, "ticket_sales.parquet", "ticket_sales", [(1, 1, Decimal(100), T0)])
    store(spark, folder, "refunds.parquet", "refunds", [(1, 2, Decimal(5), at(1))])
    feeds.run_notification_feed(spark, folder, sink, checkpoint)
    assert spark.read.parquet(sink).count() == 1
    store(spark, folder, "ticket_sales.parquet.1", "ticket_sales", [(2, 2, Decimal(100), at(2))])
    store(spark, folder, "refunds.parquet.1", "refunds", [(2, 1, Decimal(5), at(3))])
    feeds.run_notification_feed(spark, folder, sink, checkpoint)
    got = sorted((r["kind"], r["source_id"], r["passenger_id"]) for r in spark.read.parquet(sink).collect())
    assert got == [("refund", 1, 8), ("refund", 2, 7), ("sale", 1, 7), ("sale", 2, 8)]


def test_streamed_log_never_gives_a_booking_id_again(spark, tmp_path):
    opening, state, outcomes = (str(tmp_path / name) for name in ("opening", "state", "outcomes"))
    os.makedirs(opening)
    t = make_tables(spark, **base_rows(seats=2, units=2))
    for name in SCHEMAS:
        if t.has(name) and name != "api_requests":
            t.get(name).write.parquet(f"{opening}/{name}.parquet")
    apply = feeds.ticket_log_batch(spark, opening, state, outcomes)

    def log(*requests):
        return make_tables(spark, api_requests=list(requests)).api_requests

    apply(log(request(1, C.BOOK, {"passenger_id": 1, "flight_id": 1})), 0)
    apply(log(request(2, C.CART_REMOVE, {"booking_ids": [1]})), 1)
    apply(log(request(3, C.BOOK, {"passenger_id": 1, "flight_id": 1})), 2)
    made = feeds.read_outcomes(spark, outcomes).filter(F.col("route") == C.BOOK).orderBy("seq").collect()
    assert [(r["accepted"], r["booking_id"]) for r in made] == [(True, 1), (True, 2)]
