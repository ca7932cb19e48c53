"""Lifecycle batches against the plain sequential replay in tests/sequential.py."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from seatledger.plans import lifecycle as L
from seatledger.sources import commands as C
from seatledger.tables import load_tables
from tests import sequential as S
from tests.conftest import data_dir
from tests.oracle import norm

TABLES = ["passengers", "users", "flights", "tariffs", "bookings", "seats", "seat_units",
          "ticket_sales", "refunds"]


def python_tables(path):
    return {name: pq.read_table(f"{path}/{name}.parquet").to_pylist() for name in TABLES}


def typed(t, routes):
    rows = C.commands(t.api_requests, routes).collect()
    return [r.asDict() for r in rows]


JOBS = [
    ("allocate_seats", L.allocate_seats, [C.BOOK], ["accepted", "reason", "flight_id", "seat_no"]),
    ("book_for_customers", L.book_for_customers, [C.CUSTOMER_BOOK],
     ["accepted", "reason", "flight_id", "seat_no"]),
    ("pay_bookings", L.pay_bookings, [C.PAY, C.CUSTOMER_PAY],
     ["accepted", "reason", "booking_id", "amount"]),
    ("pay_carts", L.pay_carts, [C.CART_PAY], ["accepted", "reason", "paid_booking_ids", "skipped"]),
    ("cancel_bookings", L.cancel_bookings, [C.CART_REMOVE],
     ["accepted", "reason", "removed_booking_ids", "skipped"]),
    ("apply_refunds", L.apply_refunds, [C.REFUND],
     ["accepted", "reason", "sale_id", "amount", "seat_freed"]),
    ("apply_customer_refunds", L.apply_customer_refunds, [C.CUSTOMER_REFUND],
     ["accepted", "reason", "sale_id", "amount", "seat_freed"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,routes,columns", JOBS, ids=[j[0] for j in JOBS])
def test_batch_equals_sequential_replay(spark, scale, name, job, routes, columns):
    path = data_dir(scale) if scale != "odd" else data_dir("odd")
    t = load_tables(spark, path)
    expected, _ = S.replay(python_tables(path), typed(t, routes))
    got = {r["seq"]: r.asDict() for r in job(t).outcomes.collect()}
    assert set(got) == set(expected)
    bad = [(seq, {c: (norm(got[seq][c]), norm(expected[seq][c])) for c in columns
                  if norm(got[seq][c]) != norm(expected[seq][c])})
           for seq in sorted(got)
           if any(norm(got[seq][c]) != norm(expected[seq][c]) for c in columns)]
    assert not bad, f"{len(bad)} differ, first: {bad[:5]}"
