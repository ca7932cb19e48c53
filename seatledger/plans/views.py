"""Read views: directories, the flight catalogue, booking ledgers, carts and profiles.

Each view is computed for everyone at once; an optional passenger or user id
is a filter on the driving table, which Catalyst pushes into the scan.  Joins
are on keys.  Seat units and sales are joined on ``booking_id`` only after
dropping units without a booking, and units are reduced to one label per
booking first so a repeated pointer can never multiply a booking's row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seatledger.plans.reports import latest_refund
from seatledger.schema import MONEY, MONEY_SUM, REFUND_MESSAGE, SALE_MESSAGE
from seatledger.tables import Tables


def _ids_filter(df: DataFrame, column: str, ids: Iterable[int] | None) -> DataFrame:
    if ids is None:
        return df
    return df.filter(F.col(column).isin([int(i) for i in ids]))


def _eq_filter(df: DataFrame, column: str, value: int | None) -> DataFrame:
    return df if value is None else df.filter(F.col(column) == F.lit(int(value)))


# ---------------------------------------------------------------- directories

def list_airlines(t: Tables) -> DataFrame:
    return t.airlines.select("id", "name", "code").orderBy("id")


def list_tariffs(t: Tables) -> DataFrame:
    return t.tariffs.select("id", "name", "price").orderBy("id")


def list_passengers(t: Tables) -> DataFrame:
    return t.passengers.select("id", "full_name", "passport").orderBy("id")


def list_users(t: Tables) -> DataFrame:
    return t.users.select("id", "email", "role", "created_at").orderBy("id")


FLIGHT_BOARD_COLUMNS = ["id", "flight_number", "origin", "destination", "departure_time",
                        "arrival_time", "is_completed", "completed_at"]


def flight_status_board(t: Tables) -> DataFrame:
    return t.flights.select(*FLIGHT_BOARD_COLUMNS).orderBy("id")


def list_sales(t: Tables) -> DataFrame:
    return t.ticket_sales.select("id", "booking_id", "amount", "created_at").orderBy(F.desc("id"))


def list_refunds(t: Tables) -> DataFrame:
    return t.refunds.select("id", "sale_id", "amount", "created_at").orderBy(F.desc("id"))


# ---------------------------------------------------------------- catalogue

def flight_catalog(t: Tables) -> DataFrame:
    """Flights with an existing airline and tariff, plus the seat counter (0 and 0 if none)."""
    airlines = t.airlines.select(F.col("id").alias("airline_id"), F.col("code").alias("airline_code"))
    tariffs = t.tariffs.select(F.col("id").alias("tariff_id"), "price")
    seats = t.seats.select(F.col("flight_id").alias("id"), "total_seats", "available_seats")
    zero = F.lit(0).cast("int")
    return (
        t.flights.select(*FLIGHT_BOARD_COLUMNS, "airline_id", "tariff_id")
        .join(airlines, "airline_id", "inner")
        .join(tariffs, "tariff_id", "inner")
        .join(seats, "id", "left")
        .select(*FLIGHT_BOARD_COLUMNS, "airline_id", "airline_code", "tariff_id", "price",
                F.coalesce("total_seats", zero).alias("total_seats"),
                F.coalesce("available_seats", zero).alias("available_seats"))
        .orderBy("id")
    )


def bookable_flights(t: Tables) -> DataFrame:
    """Catalogue flights whose counter shows free seats; completion is not considered."""
    return (
        flight_catalog(t)
        .filter(F.col("available_seats") > 0)
        .select("id", "flight_number", "airline_code", "price", "total_seats",
                "available_seats", "is_completed")
        .orderBy("id")
    )


# ---------------------------------------------------------------- bookings

def seat_labels(t: Tables) -> DataFrame:
    """``booking_id, seat_no``: the label of the unit pointing to each booking."""
    return (
        t.seat_units.filter(F.col("booking_id").isNotNull())
        .groupBy("booking_id")
        .agg(F.min("seat_no").alias("seat_no"))
    )


def _with_seat(df: DataFrame, t: Tables, booking_col: str = "id") -> DataFrame:
    labels = seat_labels(t).withColumnRenamed("booking_id", booking_col)
    return df.join(labels, booking_col, "left").withColumn(
        "seat_no", F.coalesce("seat_no", F.lit(""))
    )


def booking_ledger(t: Tables) -> DataFrame:
    """All bookings with passenger name, flight number and seat label, newest first."""
    passengers = t.passengers.select(F.col("id").alias("passenger_id"), "full_name")
    flights = t.flights.select(F.col("id").alias("flight_id"), "flight_number")
    rows = (
        t.bookings.select("id", "passenger_id", "flight_id", "created_at")
        .join(passengers, "passenger_id", "inner")
        .join(flights, "flight_id", "inner")
    )
    return (
        _with_seat(rows, t)
        .select("id", "passenger_id", "full_name", "flight_id", "flight_number", "created_at",
                "seat_no")
        .orderBy(F.desc("id"))
    )


def priced_bookings(t: Tables, passenger_id: int | None = None) -> DataFrame:
    """Bookings whose flight and tariff exist, with the flight's current tariff price."""
    flights = t.flights.select(F.col("id").alias("flight_id"), "flight_number", "tariff_id",
                               "is_completed")
    tariffs = t.tariffs.select(F.col("id").alias("tariff_id"), F.col("price").alias("booking_amount"))
    bookings = _eq_filter(t.bookings, "passenger_id", passenger_id)
    return (
        bookings.select("id", "passenger_id", "flight_id", "created_at")
        .join(flights, "flight_id", "inner")
        .join(tariffs, "tariff_id", "inner")
    )


def passenger_bookings(t: Tables, passenger_id: int | None = None) -> DataFrame:
    """Each passenger's bookings with seat, sale, current price, latest refund and completion."""
    sales = t.ticket_sales.select(F.col("booking_id").alias("id"), F.col("id").alias("sale_id"),
                                  F.col("amount").alias("sale_amount"))
    refunds = latest_refund(t)
    rows = _with_seat(priced_bookings(t, passenger_id), t)
    return (
        rows.join(sales, "id", "left")
        .join(refunds, "sale_id", "left")
        .select("passenger_id", "id", "flight_id", "flight_number", "created_at", "seat_no",
                "sale_id", "sale_amount", "booking_amount", "refund_id", "refund_amount",
                "is_completed")
        .orderBy("passenger_id", F.desc("id"))
    )


def cart_items(t: Tables, passenger_id: int | None = None) -> DataFrame:
    """Booked but unpaid tickets at the current tariff; the cart is derived, never stored."""
    sales = t.ticket_sales.select(F.col("booking_id").alias("id"))
    rows = priced_bookings(t, passenger_id).join(sales, "id", "left_anti")
    return _with_seat(rows, t).select(
        "passenger_id", F.col("id").alias("booking_id"), "flight_id", "flight_number",
        "created_at", "seat_no", "booking_amount",
    )


def cart_totals(t: Tables, selected: Iterable[int] | None = None) -> DataFrame:
    """Per passenger with a cart: all items counted, selected items summed at current prices."""
    items = cart_items(t)
    if selected is None:
        chosen = F.lit(True)
    else:
        chosen = F.col("booking_id").isin([int(i) for i in selected])
    return items.groupBy("passenger_id").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.coalesce(F.sum(F.when(chosen, F.col("booking_amount"))),
                   F.lit(0).cast(MONEY_SUM)).cast(MONEY_SUM).alias("total"),
    )


def refundable_tickets(t: Tables, passenger_id: int | None = None) -> DataFrame:
    """Paid tickets whose sale has no refund at all; customers may refund unless completed."""
    sales = t.ticket_sales.select(F.col("booking_id").alias("id"), F.col("id").alias("sale_id"),
                                  F.col("amount").alias("sale_amount"))
    refunded = t.refunds.select("sale_id")
    return (
        priced_bookings(t, passenger_id)
        .join(sales, "id", "inner")
        .join(refunded, "sale_id", "left_anti")
        .select("passenger_id", F.col("id").alias("booking_id"), "sale_id", "sale_amount",
                "is_completed", (~F.col("is_completed")).alias("can_refund"),
                F.col("sale_amount").alias("refund_offer"))
    )


def flag_paid_bookings(t: Tables) -> DataFrame:
    """Every booking with ``has_sale``; refunds do not change the flag."""
    paid = t.ticket_sales.select(F.col("booking_id").alias("id")).distinct() \
        .withColumn("has_sale", F.lit(True))
    return (
        t.bookings.select("id", "passenger_id", "flight_id")
        .join(paid, "id", "left")
        .select(F.col("id").alias("booking_id"), "passenger_id", "flight_id",
                F.coalesce("has_sale", F.lit(False)).alias("has_sale"))
    )


def unseated_bookings(t: Tables) -> DataFrame:
    """Bookings that no seat unit points to, whatever the unit's status."""
    pointed = t.seat_units.filter(F.col("booking_id").isNotNull()).select(
        F.col("booking_id").alias("id"))
    return (
        t.bookings.select("id", "passenger_id", "flight_id", "created_at")
        .join(pointed, "id", "left_anti")
        .orderBy("id")
    )


def price_bookings(t: Tables, booking_ids: Iterable[int] | None = None) -> DataFrame:
    """Bookings priced at their flight's current tariff."""
    rows = priced_bookings(t)
    rows = _ids_filter(rows, "id", booking_ids)
    return rows.select(F.col("id").alias("booking_id"), "flight_id", "passenger_id",
                       F.col("booking_amount").alias("price"))


def sale_context(t: Tables, sale_ids: Iterable[int] | None = None) -> DataFrame:
    """Each sale with its booking, flight, passenger, amount and the flight's completion."""
    sales = _ids_filter(t.ticket_sales, "id", sale_ids)
    bookings = t.bookings.select(F.col("id").alias("booking_id"), "flight_id", "passenger_id")
    flights = t.flights.select(F.col("id").alias("flight_id"), "is_completed")
    return (
        sales.select(F.col("id").alias("sale_id"), "booking_id", "amount")
        .join(bookings, "booking_id", "inner")
        .join(flights, "flight_id", "inner")
        .select("sale_id", "booking_id", "flight_id", "passenger_id", "amount", "is_completed")
    )


# ---------------------------------------------------------------- customer profile

def user_profiles(t: Tables, user_id: int | None = None) -> DataFrame:
    """Users with their linked passenger's name and contact; unlinked users get 0 and ''."""
    users = _eq_filter(t.users, "id", user_id)
    passengers = t.passengers.select(
        F.col("id").alias("linked_id"), F.col("full_name").alias("name"),
        F.col("last_name").alias("lastname"), "contact_number")
    empty = F.lit("")
    return (
        users.select(F.col("id").alias("user_id"), "email", "role", "passenger_id")
        .join(passengers, F.col("passenger_id") == F.col("linked_id"), "left")
        .select("user_id", "email", "role",
                F.coalesce("linked_id", F.lit(0).cast("long")).alias("passenger_id"),
                F.coalesce("name", empty).alias("name"),
                F.coalesce("lastname", empty).alias("lastname"),
                F.coalesce("contact_number", empty).alias("contact_number"))
    )


def _sales_rows(t: Tables, passenger_id: int | None = None) -> DataFrame:
    bookings = _eq_filter(t.bookings, "passenger_id", passenger_id).select(
        F.col("id").alias("booking_id"), "passenger_id", "flight_id")
    flights = t.flights.select(F.col("id").alias("flight_id"), "flight_number")
    return (
        t.ticket_sales.select("id", "booking_id", "amount", "created_at")
        .join(bookings, "booking_id", "inner")
        .join(flights, "flight_id", "inner")
    )


def sales_history(t: Tables, passenger_id: int | None = None) -> DataFrame:
    """Each passenger's purchases, refunded ones included with their original amount."""
    return (
        _sales_rows(t, passenger_id)
        .select("passenger_id", "id", "amount", "created_at", "booking_id", "flight_number")
        .orderBy("passenger_id", F.desc("id"))
    )


def refund_history(t: Tables, passenger_id: int | None = None) -> DataFrame:
    """Each passenger's refunds with sale, booking and flight number, newest first."""
    sales = _sales_rows(t, passenger_id).select(
        F.col("id").alias("sale_id"), "booking_id", "passenger_id", "flight_number")
    return (
        t.refunds.select("id", "sale_id", "amount", "created_at")
        .join(sales, "sale_id", "inner")
        .select("passenger_id", "id", "amount", "created_at", "sale_id", "booking_id",
                "flight_number")
        .orderBy("passenger_id", F.desc("id"))
    )


SALE_ENTRY = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("amount", MONEY),
    T.StructField("created_at", T.TimestampType()), T.StructField("booking_id", T.LongType()),
    T.StructField("flight_number", T.StringType()),
])
REFUND_ENTRY = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("amount", MONEY),
    T.StructField("created_at", T.TimestampType()), T.StructField("sale_id", T.LongType()),
    T.StructField("booking_id", T.LongType()), T.StructField("flight_number", T.StringType()),
])


def profile_documents(t: Tables, user_id: int | None = None) -> DataFrame:
    """One nested profile per user with its sales and refund histories, newest first.

    Each history is aggregated per passenger on its own (partial aggregation
    before the shuffle) and only then joined, so neither multiplies the other.
    Sorting the structs descending orders by their leading ``id``.
    """
    profiles = user_profiles(t, user_id)
    sales = (
        _sales_rows(t)
        .groupBy(F.col("passenger_id").alias("pid"))
        .agg(F.sort_array(F.collect_list(F.struct(*[F.col(f.name) for f in SALE_ENTRY.fields])),
                          asc=False).alias("sales_history"))
    )
    refunds = (
        refund_history(t).groupBy(F.col("passenger_id").alias("pid"))
        .agg(F.sort_array(F.collect_list(F.struct(*[F.col(f.name) for f in REFUND_ENTRY.fields])),
                          asc=False).alias("refund_history"))
    )
    no_sales = F.array().cast(T.ArrayType(SALE_ENTRY))
    no_refunds = F.array().cast(T.ArrayType(REFUND_ENTRY))
    return (
        profiles
        .join(sales, F.col("passenger_id") == F.col("pid"), "left").drop("pid")
        .join(refunds, F.col("passenger_id") == F.col("pid"), "left").drop("pid")
        .select("user_id", "email", "role", "passenger_id", "name", "lastname", "contact_number",
                F.coalesce("sales_history", no_sales).alias("sales_history"),
                F.coalesce("refund_history", no_refunds).alias("refund_history"))
    )


# ---------------------------------------------------------------- notifications

def derive_notifications(t: Tables, sales: DataFrame | None = None,
                         refunds: DataFrame | None = None,
                         sale_lookup: DataFrame | None = None) -> DataFrame:
    """One message per sale and per refund to the booking's passenger.

    ``sales`` and ``refunds`` default to the stored tables; batch jobs pass the
    rows they just created.  Refunds resolve their booking through
    ``sale_lookup``, by default the stored sales plus the given ones.
    """
    sales = t.ticket_sales if sales is None else sales
    refunds = t.refunds if refunds is None else refunds
    bookings = t.bookings.select(F.col("id").alias("booking_id"), "passenger_id")
    sale_rows = (
        sales.select(F.col("id").alias("source_id"), "booking_id", "created_at")
        .join(bookings, "booking_id", "inner")
        .select(F.lit("sale").alias("kind"), "source_id", "passenger_id",
                F.lit(SALE_MESSAGE).alias("message"), "created_at")
    )
    if sale_lookup is not None:
        known_sales = sale_lookup.select("id", "booking_id")
    else:
        known_sales = t.ticket_sales.select("id", "booking_id")
        if sales is not t.ticket_sales:
            known_sales = known_sales.unionByName(sales.select("id", "booking_id"))
    refund_rows = (
        refunds.select(F.col("id").alias("source_id"), "sale_id", "created_at")
        .join(known_sales.withColumnRenamed("id", "sale_id"), "sale_id", "inner")
        .join(bookings, "booking_id", "inner")
        .select(F.lit("refund").alias("kind"), "source_id", "passenger_id",
                F.lit(REFUND_MESSAGE).alias("message"), "created_at")
    )
    return sale_rows.unionByName(refund_rows)


def recent_notifications(t: Tables, passenger_id: int | None = None, limit: int = 200) -> DataFrame:
    """The latest ``limit`` notifications, newest first; the passenger filter comes first.

    Notifications are ordered by time, then sales before refunds, then source id.
    The limit is a distributed top-k (each partition keeps its own top rows).
    """
    rows = _eq_filter(derive_notifications(t), "passenger_id", passenger_id)
    kind_rank = F.when(F.col("kind") == "sale", 0).otherwise(1)
    return rows.orderBy(F.desc("created_at"), kind_rank.desc(), F.desc("source_id")).limit(limit)


# ---------------------------------------------------------------- batch inputs

def earliest_rows(t: Tables, table: str = "bookings", n: int = 100) -> DataFrame:
    """The ``n`` rows with the smallest id of bookings or ticket_sales, by id."""
    if table not in ("bookings", "ticket_sales"):
        raise ValueError(f"earliest_rows reads bookings or ticket_sales, not {table!r}")
    if n < 0:
        raise ValueError("n must be >= 0")
    return t.get(table).select("id", "created_at").orderBy("id").limit(n)


def free_units(t: Tables, units: DataFrame | None = None) -> DataFrame:
    """Units that can be handed out: status exactly 'available' and no booking."""
    units = t.seat_units if units is None else units
    return units.filter((F.col("status") == "available") & F.col("booking_id").isNull())


def first_free_seats(t: Tables, k: int = 1) -> DataFrame:
    """Per flight, the ``k`` free units with the lowest unit id.

    A ``row_number() <= k`` filter lets Spark keep only ``k`` rows per flight in
    each task before the shuffle, so a large flight costs ``k`` rows, not all.
    """
    if k < 1:
        raise ValueError("k must be >= 1")
    w = Window.partitionBy("flight_id").orderBy("unit_id")
    return (
        free_units(t)
        .select("flight_id", F.col("id").alias("unit_id"), "seat_no")
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
    )


# ---------------------------------------------------------------- SQL statements of the views

LIST_AIRLINES_SQL = "SELECT id, name, code FROM airlines ORDER BY id"
LIST_TARIFFS_SQL = "SELECT id, name, price FROM tariffs ORDER BY id"
LIST_PASSENGERS_SQL = "SELECT id, full_name, passport FROM passengers ORDER BY id"
LIST_USERS_SQL = "SELECT id, email, role, created_at FROM users ORDER BY id"
LIST_SALES_SQL = "SELECT id, booking_id, amount, created_at FROM ticket_sales ORDER BY id DESC"
LIST_REFUNDS_SQL = "SELECT id, sale_id, amount, created_at FROM refunds ORDER BY id DESC"
FLIGHT_STATUS_BOARD_SQL = """
SELECT id, flight_number, origin, destination, departure_time, arrival_time, is_completed,
       completed_at FROM flights ORDER BY id
"""

FLIGHT_CATALOG_SQL = """
SELECT f.id, f.flight_number, f.origin, f.destination, f.departure_time, f.arrival_time,
       f.is_completed, f.completed_at, f.airline_id, a.code AS airline_code, f.tariff_id, t.price,
       CAST(coalesce(s.total_seats, 0) AS INTEGER) AS total_seats,
       CAST(coalesce(s.available_seats, 0) AS INTEGER) AS available_seats
FROM flights f JOIN airlines a ON a.id = f.airline_id JOIN tariffs t ON t.id = f.tariff_id
LEFT JOIN seats s ON s.flight_id = f.id ORDER BY f.id
"""

BOOKABLE_FLIGHTS_SQL = """
SELECT f.id, f.flight_number, a.code AS airline_code, t.price, s.total_seats, s.available_seats,
       f.is_completed
FROM flights f JOIN airlines a ON a.id = f.airline_id JOIN tariffs t ON t.id = f.tariff_id
JOIN seats s ON s.flight_id = f.id WHERE s.available_seats > 0 ORDER BY f.id
"""

CART_ITEMS_SQL = """
SELECT b.passenger_id, b.id AS booking_id, b.flight_id, f.flight_number, b.created_at,
       coalesce(u.seat_no, '') AS seat_no, t.price AS booking_amount
FROM bookings b JOIN flights f ON f.id = b.flight_id JOIN tariffs t ON t.id = f.tariff_id
LEFT JOIN seat_units u ON u.booking_id = b.id
WHERE NOT EXISTS (SELECT 1 FROM ticket_sales s WHERE s.booking_id = b.id)
"""

CART_TOTALS_SQL = """
SELECT b.passenger_id, CAST(count(*) AS BIGINT) AS item_count,
       CAST(coalesce(sum(t.price), 0) AS DECIMAL(22,2)) AS total
FROM bookings b JOIN flights f ON f.id = b.flight_id JOIN tariffs t ON t.id = f.tariff_id
WHERE NOT EXISTS (SELECT 1 FROM ticket_sales s WHERE s.booking_id = b.id)
GROUP BY b.passenger_id
"""

REFUNDABLE_TICKETS_SQL = """
SELECT b.passenger_id, b.id AS booking_id, s.id AS sale_id, s.amount AS sale_amount,
       f.is_completed, NOT f.is_completed AS can_refund, s.amount AS refund_offer
FROM bookings b JOIN flights f ON f.id = b.flight_id JOIN tariffs t ON t.id = f.tariff_id
JOIN ticket_sales s ON s.booking_id = b.id
WHERE NOT EXISTS (SELECT 1 FROM refunds r WHERE r.sale_id = s.id)
"""

FLAG_PAID_BOOKINGS_SQL = """
SELECT b.id AS booking_id, b.passenger_id, b.flight_id,
       EXISTS (SELECT 1 FROM ticket_sales s WHERE s.booking_id = b.id) AS has_sale
FROM bookings b
"""

UNSEATED_BOOKINGS_SQL = """
SELECT b.id, b.passenger_id, b.flight_id, b.created_at FROM bookings b
WHERE NOT EXISTS (SELECT 1 FROM seat_units u WHERE u.booking_id = b.id) ORDER BY b.id
"""

PRICE_BOOKINGS_SQL = """
SELECT b.id AS booking_id, b.flight_id, b.passenger_id, t.price
FROM bookings b JOIN flights f ON f.id = b.flight_id JOIN tariffs t ON t.id = f.tariff_id
"""

SALE_CONTEXT_SQL = """
SELECT s.id AS sale_id, s.booking_id, b.flight_id, b.passenger_id, s.amount, f.is_completed
FROM ticket_sales s JOIN bookings b ON b.id = s.booking_id JOIN flights f ON f.id = b.flight_id
"""

USER_PROFILES_SQL = """
SELECT u.id AS user_id, u.email, u.role, coalesce(p.id, 0) AS passenger_id,
       coalesce(p.full_name, '') AS name, coalesce(p.last_name, '') AS lastname,
       coalesce(p.contact_number, '') AS contact_number
FROM users u LEFT JOIN passengers p ON p.id = u.passenger_id
"""

SALES_HISTORY_SQL = """
SELECT b.passenger_id, s.id, s.amount, s.created_at, s.booking_id, f.flight_number
FROM ticket_sales s JOIN bookings b ON b.id = s.booking_id JOIN flights f ON f.id = b.flight_id
ORDER BY b.passenger_id, s.id DESC
"""

REFUND_HISTORY_SQL = """
SELECT b.passenger_id, r.id, r.amount, r.created_at, r.sale_id, s.booking_id, f.flight_number
FROM refunds r JOIN ticket_sales s ON s.id = r.sale_id JOIN bookings b ON b.id = s.booking_id
JOIN flights f ON f.id = b.flight_id ORDER BY b.passenger_id, r.id DESC
"""

DERIVE_NOTIFICATIONS_SQL = f"""
SELECT 'sale' AS kind, s.id AS source_id, b.passenger_id,
       '{SALE_MESSAGE}' AS message, s.created_at
FROM ticket_sales s JOIN bookings b ON b.id = s.booking_id
UNION ALL
SELECT 'refund', r.id, b.passenger_id, '{REFUND_MESSAGE}', r.created_at
FROM refunds r JOIN ticket_sales s ON s.id = r.sale_id JOIN bookings b ON b.id = s.booking_id
"""

RECENT_NOTIFICATIONS_SQL = f"""
SELECT * FROM ({DERIVE_NOTIFICATIONS_SQL}) n
ORDER BY created_at DESC, CASE WHEN kind = 'sale' THEN 0 ELSE 1 END DESC, source_id DESC
LIMIT 200
"""

EARLIEST_BOOKINGS_SQL = "SELECT id, created_at FROM bookings ORDER BY id LIMIT 100"

FIRST_FREE_SEATS_SQL = """
SELECT flight_id, unit_id, seat_no, rank FROM (
  SELECT flight_id, id AS unit_id, seat_no,
         CAST(row_number() OVER (PARTITION BY flight_id ORDER BY id) AS INTEGER) AS rank
  FROM seat_units WHERE status = 'available' AND booking_id IS NULL) WHERE rank <= 1
"""
