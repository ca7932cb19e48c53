"""Seat inventory: counters, physical seat units and the jobs that keep them consistent.

Availability is stored twice.  ``seats`` holds one counter per flight and
``seat_units`` one row per physical seat; the two can disagree.  Booking needs
both, the catalogue reads the counter and occupancy counts units.  None of the
jobs here runs implicitly; each returns the changed tables as new DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatledger.functions.timerange import parse_bound
from seatledger.operators.ids import high_water, offset_ids
from seatledger.operators.parts import parts_for
from seatledger.operators.ranking import rank_within
from seatledger.plans.views import free_units
from seatledger.session import materialize
from seatledger.tables import Change, Tables


def seat_label(n: Column) -> Column:
    """'S' and the seat number, zero-padded to three digits; longer numbers are kept whole."""
    return F.format_string("S%03d", n)


def _label_span(flights_like: DataFrame, column: str = "flight_id") -> DataFrame:
    """One row, ``_span``: one more than the largest flight id, the stride of new unit ids."""
    return flights_like.agg((F.coalesce(F.max(column), F.lit(0)) + 1).cast("long").alias("_span"))


def seat_numbers(counters: DataFrame) -> DataFrame:
    """``flight_id, seat_number, seat_no`` for every seat of every counter with seats.

    ``sequence(1, 0)`` would count down, so counters without seats are dropped first.
    """
    return (
        counters.filter(F.col("total_seats") > 0)
        .select("flight_id", F.explode(F.sequence(F.lit(1), F.col("total_seats"))).alias("seat_number"))
        .withColumn("seat_no", seat_label(F.col("seat_number")))
    )


def generate_seat_units(seats: DataFrame) -> DataFrame:
    """One available unit per seat of each counter, labelled S001 upwards.

    Unit ids rise with the seat number within a flight: ``(n - 1) * span + flight_id``.
    """
    span = _label_span(seats)
    return (
        seat_numbers(seats)
        .crossJoin(F.broadcast(span))
        .select(((F.col("seat_number") - 1) * F.col("_span") + F.col("flight_id")).alias("unit_id"),
                "flight_id", "seat_no", F.lit("available").alias("status"),
                F.lit(None).cast("long").alias("booking_id"))
    )


def missing_units(counters: DataFrame, units: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Units every counter implies but the flight lacks, with new ids above all existing ones.

    Returns rows in the ``seat_units`` schema plus ``seat_number``.
    """
    wanted = seat_numbers(counters)
    have = units.select("flight_id", "seat_no")
    lacking = wanted.join(have, ["flight_id", "seat_no"], "left_anti")
    span = _label_span(counters.select("flight_id").unionByName(units.select("flight_id")))
    with_span = lacking.crossJoin(F.broadcast(span))
    numbered = offset_ids(with_span, units, F.col("seat_number"), F.col("_span"),
                          F.col("flight_id"), out="id")
    created = as_of if as_of is not None else F.current_timestamp()
    return numbered.select(
        "id", "flight_id", "seat_no", F.lit("available").alias("status"),
        F.lit(None).cast("long").alias("booking_id"), created.alias("created_at"), "seat_number")


def repair_inventory(t: Tables, capacities: DataFrame | None = None,
                     as_of: Column | None = None) -> Change:
    """Add missing counters from ``capacities``, then every missing unit of every counter.

    Existing counters and units are never changed; extra units beyond the total
    stay.  A second run adds nothing.  Outcomes are the whole resulting
    ``seat_units`` table with ``is_new`` marking the added units.
    """
    seats = t.seats
    if capacities is not None:
        known = t.flights.select(F.col("id").alias("flight_id"))
        lacking = (
            capacities.select("flight_id", F.col("total_seats").cast("int"))
            .join(known, "flight_id", "left_semi")
            .join(seats.select("flight_id"), "flight_id", "left_anti")
        )
        new_counters = lacking.crossJoin(F.broadcast(high_water(seats))).select(
            (F.col("_ids_hw") + F.col("flight_id")).alias("id"), "flight_id", "total_seats",
            F.col("total_seats").alias("available_seats"))
        seats = seats.unionByName(new_counters)
    added = missing_units(seats, t.seat_units, as_of).drop("seat_number")
    units = t.seat_units.withColumn("is_new", F.lit(False)).unionByName(
        added.withColumn("is_new", F.lit(True)))
    outcomes = units.select("flight_id", "seat_no", "status", "booking_id", "is_new")
    return Change(outcomes, t.with_tables(seats=seats, seat_units=units.drop("is_new")),
                  ("seats", "seat_units"))


def reconcile_seat_counters(t: Tables) -> DataFrame:
    """Each counter set to its flight's units with status exactly 'available'.

    A flight without any unit keeps its counter.  Never run implicitly.
    """
    per_flight = t.seat_units.groupBy("flight_id").agg(
        F.count_if(F.col("status") == "available").cast("int").alias("_available"))
    return (
        t.seats.join(per_flight, "flight_id", "left")
        .select("id", "flight_id", "total_seats",
                F.coalesce("_available", "available_seats").alias("new_available"),
                "available_seats")
        .select("id", "flight_id", "total_seats", F.col("new_available").alias("available_seats"),
                (F.col("new_available") != F.col("available_seats")).alias("changed"))
    )


def sync_sold_status(t: Tables) -> DataFrame:
    """Units whose booking has a sale become 'sold', whatever their status was."""
    paid = t.ticket_sales.select("booking_id").distinct().withColumn("_paid", F.lit(True))
    units = t.seat_units.join(paid, "booking_id", "left")
    status = F.when(F.col("_paid") & F.col("booking_id").isNotNull(), F.lit("sold")) \
        .otherwise(F.col("status"))
    return units.select(
        "id", "flight_id", "seat_no", "booking_id", status.alias("status"),
        (status != F.col("status")).alias("changed"))


def fully_refunded_sales(t: Tables, refunds: DataFrame | None = None) -> DataFrame:
    """``sale_id, booking_id``: sales whose refunds add up to at least their amount.

    A sale counts only once it has a refund, so a 0.00 sale needs one refund row.
    """
    refunds = t.refunds if refunds is None else refunds
    totals = refunds.groupBy("sale_id").agg(F.sum("amount").alias("_refunded"))
    return (
        t.ticket_sales.select(F.col("id").alias("sale_id"), "booking_id", "amount")
        .join(totals, "sale_id", "inner")
        .filter(F.col("_refunded") >= F.col("amount"))
        .select("sale_id", "booking_id")
    )


def raise_counters(seats: DataFrame, freed_per_flight: DataFrame) -> DataFrame:
    """Counters raised by ``freed`` per flight, never above their total."""
    return (
        seats.join(freed_per_flight, "flight_id", "left")
        .withColumn("available_seats",
                    F.least(F.col("total_seats"),
                            F.col("available_seats") + F.coalesce("freed", F.lit(0))).cast("int"))
        .select(*seats.columns)
    )


def release_refunded_seats(t: Tables) -> Change:
    """Free every unit that points to a fully refunded sale's booking and return the seat.

    Outcomes: ``sale_id, booking_id, unit_id, flight_id`` per freed unit.  The
    flight's counter rises by the freed units, capped at its total.  Booking
    and sale stay, and a second run frees nothing.
    """
    full = fully_refunded_sales(t)
    pointed = t.seat_units.filter(F.col("booking_id").isNotNull()).select(
        F.col("id").alias("unit_id"), "booking_id", "flight_id")
    freed = full.join(pointed, "booking_id", "inner").select(
        "sale_id", "booking_id", "unit_id", "flight_id")
    free_ids = freed.select(F.col("unit_id").alias("id"), F.lit(True).alias("_freed"))
    units = (
        t.seat_units.join(free_ids, "id", "left")
        .withColumn("status", F.when(F.col("_freed"), F.lit("available")).otherwise(F.col("status")))
        .withColumn("booking_id", F.when(F.col("_freed"), F.lit(None).cast("long"))
                    .otherwise(F.col("booking_id")))
        .select(*t.seat_units.columns)
    )
    per_flight = freed.groupBy("flight_id").agg(F.count(F.lit(1)).cast("int").alias("freed"))
    seats = raise_counters(t.seats, per_flight)
    return Change(freed, t.with_tables(seat_units=units, seats=seats), ("seat_units", "seats"))


def assign_missing_seats(t: Tables) -> Change:
    """Hold a free unit for each unseated booking, the n-th booking of a flight taking the n-th unit.

    Fully refunded bookings are skipped; bookings beyond the free units stay
    unseated.  Both sides are ranked per flight with the skew-safe running count.
    """
    pointed = t.seat_units.filter(F.col("booking_id").isNotNull()).select(
        F.col("booking_id").alias("id"))
    refunded = fully_refunded_sales(t).select(F.col("booking_id").alias("id"))
    candidates = (
        t.bookings.select("id", "flight_id")
        .join(pointed, "id", "left_anti")
        .join(refunded, "id", "left_anti")
    )
    ranked_bookings = rank_within(candidates, ["flight_id"], "id", "n")
    ranked_units = rank_within(
        free_units(t).select(F.col("id").alias("unit_id"), "flight_id", "seat_no"),
        ["flight_id"], "unit_id", "n")
    assigned = ranked_bookings.join(ranked_units, ["flight_id", "n"], "inner").select(
        F.col("id").alias("booking_id"), "flight_id", "unit_id", "seat_no")
    held = assigned.select(F.col("unit_id").alias("id"), F.col("booking_id").alias("_booking"))
    units = (
        t.seat_units.join(held, "id", "left")
        .withColumn("status", F.when(F.col("_booking").isNotNull(), F.lit("held"))
                    .otherwise(F.col("status")))
        .withColumn("booking_id", F.coalesce("_booking", "booking_id"))
        .select(*t.seat_units.columns)
    )
    return Change(assigned, t.with_tables(seat_units=units), ("seat_units",))


def expire_unpaid_bookings(t: Tables, as_of="2026-07-01T00:00:00Z", max_age_days: int = 3) -> Change:
    """Remove bookings unpaid for ``max_age_days`` and give free units to bookings that have none.

    Paid bookings are seated first, then unpaid ones, each by id and taking the lowest free unit; fully refunded
    ones are not seated.  Units become 'sold' or 'held', and the flight's counter follows, staying between 0 and its
    total.  Outcomes, one per flight: ``flight_id, expired, freed, seated, waiting, available_seats``.
    ``decisions`` holds the removed bookings, and ``seat_events`` each seated booking with its unit.  A second run
    changes nothing.
    """
    latest = F.lit(parse_bound(as_of)) - F.make_dt_interval(F.lit(max_age_days))
    paid = t.ticket_sales.select(F.col("booking_id").alias("id")).distinct()
    expired = materialize(t.bookings.filter(F.col("created_at") <= latest).join(paid, "id", "left_anti"))
    bookings = t.bookings.join(expired.select("id"), "id", "left_anti").select(*t.bookings.columns)
    gone = expired.select(F.col("id").alias("booking_id"), F.lit(True).alias("_freed"))
    units = materialize(
        t.seat_units.join(gone, "booking_id", "left")
        .withColumn("status", F.when(F.col("_freed"), "available").otherwise(F.col("status")))
        .withColumn("booking_id", F.when(F.col("_freed").isNull(), F.col("booking_id"))))

    pointed = units.filter(F.col("booking_id").isNotNull()).select(F.col("booking_id").alias("id"))
    refunded = fully_refunded_sales(t).select(F.col("booking_id").alias("id"))
    unseated = bookings.select("id", "flight_id").join(pointed, "id", "left_anti").join(refunded, "id", "left_anti").join(
        paid.withColumn("paid", F.lit(True)), "id", "left").withColumn("paid", F.coalesce("paid", F.lit(False)))
    unseated = materialize(rank_within(unseated, ["flight_id", "paid"], "id", "n"))
    first = unseated.filter("paid").groupBy("flight_id").agg(F.count(F.lit(1)).alias("_paid"))
    queue = unseated.join(first, "flight_id", "left").withColumn(
        "n", F.when(F.col("paid"), F.col("n")).otherwise(F.col("n") + F.coalesce("_paid", F.lit(0))))
    free = rank_within(free_units(t, units).select(F.col("id").alias("unit_id"), "flight_id", "seat_no"),
                       ["flight_id"], "unit_id", "n")
    seated = materialize(queue.join(free, ["flight_id", "n"]).select(
        F.col("id").alias("booking_id"), "flight_id", "unit_id", "seat_no", "paid"))

    given = seated.select(F.col("unit_id").alias("id"), F.col("booking_id").alias("_booking"), "paid")
    seat_units = units.join(given, "id", "left").withColumn(
        "status", F.when(F.col("paid"), "sold").when(~F.col("paid"), "held").otherwise(F.col("status"))).withColumn(
        "booking_id", F.coalesce("_booking", "booking_id")).select(*t.seat_units.columns)

    per_flight = t.flights.select(F.col("id").alias("flight_id"))
    for name, rows in (("expired", expired), ("freed", units.filter("_freed")), ("seated", seated), ("_unseated", unseated)):
        per_flight = per_flight.join(rows.groupBy("flight_id").agg(F.count(F.lit(1)).alias(name)), "flight_id", "left")
    per_flight = per_flight.na.fill(0)
    free_now = F.least(F.greatest(F.col("available_seats") + F.col("freed") - F.col("seated"), F.lit(0)), F.col("total_seats"))
    seats = t.seats.join(per_flight, "flight_id", "left").withColumn(
        "available_seats", F.coalesce(free_now, "available_seats").cast("int")).select(*t.seats.columns)
    outcomes = per_flight.join(seats.select("flight_id", "available_seats"), "flight_id", "left").select(
        "flight_id", "expired", "freed", "seated", (F.col("_unseated") - F.col("seated")).alias("waiting"), "available_seats")
    return Change(outcomes, t.with_tables(bookings=bookings, seat_units=seat_units, seats=seats),
                  ("bookings", "seat_units", "seats"), decisions=expired, seat_events=seated.drop("paid"))


def seat_inventory_audit(t: Tables) -> DataFrame:
    """Per flight, the counter next to the physical units, with the disagreements flagged."""
    s = F.col("status")
    units = t.seat_units.groupBy("flight_id").agg(
        F.count(F.lit(1)).alias("unit_count"),
        F.count_if((s == "available") & F.col("booking_id").isNull()).cast("long").alias("free_units"),
        F.count_if(s == "held").cast("long").alias("held_units"),
        F.count_if(s == "sold").cast("long").alias("sold_units"),
        F.count_if(~s.isin("available", "held", "sold")).cast("long").alias("other_units"),
    )
    counters = t.seats.select("flight_id", F.col("total_seats").alias("counter_total"),
                              F.col("available_seats").alias("counter_available"))
    zero = F.lit(0).cast("long")
    audit = (
        t.flights.select(F.col("id").alias("flight_id"))
        .join(counters, "flight_id", "left")
        .join(units, "flight_id", "left")
        .select(
            "flight_id", "counter_total", "counter_available",
            F.coalesce("unit_count", zero).alias("unit_count"),
            F.coalesce("free_units", zero).alias("free_units"),
            F.coalesce("held_units", zero).alias("held_units"),
            F.coalesce("sold_units", zero).alias("sold_units"),
            F.coalesce("other_units", zero).alias("other_units"),
            F.col("counter_total").isNull().alias("no_counter"),
            F.col("unit_count").isNull().alias("no_units"),
        )
        .withColumn("drift", (F.col("counter_available") - F.col("free_units")).cast("long"))
    )
    mismatch = (F.col("no_counter") | F.col("no_units") | (F.col("drift") != 0)
                | (F.col("counter_total") != F.col("unit_count")))
    return audit.select(
        "flight_id", "counter_total", "counter_available", "unit_count", "free_units",
        "held_units", "sold_units", "other_units", "drift", "no_counter", "no_units",
        F.coalesce(mismatch, F.lit(True)).alias("mismatch"))


def apply_schedule(t: Tables, schedule: DataFrame, as_of) -> DataFrame:
    """Set route and times by exact flight number from ``schedule``, relative to ``as_of``.

    ``schedule`` has ``flight_number, origin, destination, departure_offset,
    arrival_offset`` (day-time intervals), at most one entry per number.
    Flights without an entry keep their stored values.
    """
    base = F.lit(as_of).cast("timestamp")
    entries = schedule.select(
        "flight_number", F.col("origin").alias("_origin"), F.col("destination").alias("_dest"),
        (base + F.col("departure_offset")).alias("_dep"), (base + F.col("arrival_offset")).alias("_arr"),
        F.lit(True).alias("_hit"))
    rows = t.flights.join(entries, "flight_number", "left")
    hit = F.coalesce("_hit", F.lit(False))
    return rows.select(
        "id", "flight_number",
        F.when(hit, F.col("_origin")).otherwise(F.col("origin")).alias("origin"),
        F.when(hit, F.col("_dest")).otherwise(F.col("destination")).alias("destination"),
        F.when(hit, F.col("_dep")).otherwise(F.col("departure_time")).alias("departure_time"),
        F.when(hit, F.col("_arr")).otherwise(F.col("arrival_time")).alias("arrival_time"),
    )


GENERATE_SEAT_UNITS_SQL = """
SELECT CAST((g.n - 1) * (m.span) + s.flight_id AS BIGINT) AS unit_id, s.flight_id,
       printf('S%03d', g.n) AS seat_no, 'available' AS status, CAST(NULL AS BIGINT) AS booking_id
FROM seats s
CROSS JOIN (SELECT coalesce(max(flight_id), 0) + 1 AS span FROM seats) m
CROSS JOIN LATERAL (SELECT unnest(range(1, s.total_seats + 1)) AS n) g
WHERE s.total_seats > 0
"""

RECONCILE_SEAT_COUNTERS_SQL = """
WITH u AS (SELECT flight_id, CAST(count(*) FILTER (WHERE status = 'available') AS INTEGER) AS a
           FROM seat_units GROUP BY flight_id)
SELECT s.id, s.flight_id, s.total_seats, coalesce(u.a, s.available_seats) AS available_seats,
       coalesce(u.a, s.available_seats) <> s.available_seats AS changed
FROM seats s LEFT JOIN u ON u.flight_id = s.flight_id
"""

SYNC_SOLD_STATUS_SQL = """
SELECT u.id, u.flight_id, u.seat_no, u.booking_id,
       CASE WHEN u.booking_id IS NOT NULL AND EXISTS (SELECT 1 FROM ticket_sales s WHERE s.booking_id = u.booking_id)
            THEN 'sold' ELSE u.status END AS status,
       (CASE WHEN u.booking_id IS NOT NULL AND EXISTS (SELECT 1 FROM ticket_sales s WHERE s.booking_id = u.booking_id)
            THEN 'sold' ELSE u.status END) <> u.status AS changed
FROM seat_units u
"""

RELEASE_REFUNDED_SEATS_SQL = """
WITH full_sales AS (
  SELECT s.id AS sale_id, s.booking_id FROM ticket_sales s
  JOIN (SELECT sale_id, sum(amount) AS r FROM refunds GROUP BY sale_id) t ON t.sale_id = s.id
  WHERE t.r >= s.amount)
SELECT f.sale_id, f.booking_id, u.id AS unit_id, u.flight_id
FROM full_sales f JOIN seat_units u ON u.booking_id = f.booking_id
"""

SEAT_INVENTORY_AUDIT_SQL = """
WITH u AS (
  SELECT flight_id, count(*) AS unit_count,
         count(*) FILTER (WHERE status = 'available' AND booking_id IS NULL) AS free_units,
         count(*) FILTER (WHERE status = 'held') AS held_units,
         count(*) FILTER (WHERE status = 'sold') AS sold_units,
         count(*) FILTER (WHERE status NOT IN ('available', 'held', 'sold')) AS other_units
  FROM seat_units GROUP BY flight_id)
SELECT f.id AS flight_id, s.total_seats AS counter_total, s.available_seats AS counter_available,
       CAST(coalesce(u.unit_count, 0) AS BIGINT) AS unit_count,
       CAST(coalesce(u.free_units, 0) AS BIGINT) AS free_units,
       CAST(coalesce(u.held_units, 0) AS BIGINT) AS held_units,
       CAST(coalesce(u.sold_units, 0) AS BIGINT) AS sold_units,
       CAST(coalesce(u.other_units, 0) AS BIGINT) AS other_units,
       CAST(s.available_seats - coalesce(u.free_units, 0) AS BIGINT) AS drift,
       s.flight_id IS NULL AS no_counter, u.flight_id IS NULL AS no_units,
       coalesce(s.flight_id IS NULL OR u.flight_id IS NULL
                OR s.available_seats - coalesce(u.free_units, 0) <> 0
                OR s.total_seats <> coalesce(u.unit_count, 0), TRUE) AS mismatch
FROM flights f LEFT JOIN seats s ON s.flight_id = f.id LEFT JOIN u ON u.flight_id = f.id
"""

ASSIGN_MISSING_SEATS_SQL = """
WITH full_sales AS (
  SELECT s.booking_id FROM ticket_sales s
  JOIN (SELECT sale_id, sum(amount) AS r FROM refunds GROUP BY sale_id) t ON t.sale_id = s.id
  WHERE t.r >= s.amount),
c AS (
  SELECT b.id, b.flight_id, row_number() OVER (PARTITION BY b.flight_id ORDER BY b.id) AS n
  FROM bookings b
  WHERE NOT EXISTS (SELECT 1 FROM seat_units u WHERE u.booking_id = b.id)
    AND b.id NOT IN (SELECT booking_id FROM full_sales)),
f AS (
  SELECT id, flight_id, seat_no, row_number() OVER (PARTITION BY flight_id ORDER BY id) AS n
  FROM seat_units WHERE status = 'available' AND booking_id IS NULL)
SELECT c.id AS booking_id, c.flight_id, f.id AS unit_id, f.seat_no
FROM c JOIN f ON f.flight_id = c.flight_id AND f.n = c.n
"""


def audit_tickets(t: Tables) -> DataFrame:
    """``problem, id, booking_id``: where bookings, seat units, sales and refunds don't fit together.

    ``id`` is a seat unit for wrong_flight, not_sold, not_paid, seat_kept and no_booking,
    a booking for no_seat, and a sale for over_refunded.  Rows that name a missing
    booking are left to the constraint check.
    """
    parts = parts_for(t.bookings, t.seat_units, t.ticket_sales, t.refunds)
    refunded = t.refunds.repartition(parts, "sale_id").groupBy("sale_id").agg(F.sum("amount").alias("_refunded"))
    sales = t.ticket_sales.select(F.col("id").alias("sale_id"), "booking_id", "amount").join(
        refunded, "sale_id", "left").repartition(parts, "booking_id")
    paid = sales.groupBy("booking_id").agg(F.every(F.coalesce(F.col("_refunded") >= F.col("amount"), F.lit(False))).alias("_full"))
    bookings = t.bookings.select(F.col("id").alias("booking_id"), F.col("flight_id").alias("_flight")).join(
        paid, "booking_id", "left")
    full, sold = F.coalesce("_full", F.lit(False)), F.col("status").eqNullSafe("sold")
    pointing = t.seat_units.filter(F.col("booking_id").isNotNull()).select(
        "id", "booking_id", "flight_id", "status").repartition(parts, "booking_id")
    problems = {
        "wrong_flight": F.col("flight_id") != F.col("_flight"),
        "not_sold": F.col("_full").isNotNull() & ~full & ~sold,
        "not_paid": F.col("_full").isNull() & sold,
        "seat_kept": full,
    }
    of_units = pointing.join(bookings, "booking_id").select("id", "booking_id", F.explode(F.array(*[
        F.when(broken, name) for name, broken in problems.items()])).alias("problem")).filter("problem IS NOT NULL")
    no_booking = t.seat_units.filter(F.col("booking_id").isNull() & F.col("status").isin("held", "sold")).select(
        "id", "booking_id", F.lit("no_booking").alias("problem"))
    no_seat = bookings.filter(~full).join(pointing.select("booking_id"), "booking_id", "left_anti").select(
        F.col("booking_id").alias("id"), "booking_id", F.lit("no_seat").alias("problem"))
    over = sales.filter(F.col("_refunded") > F.col("amount")).join(bookings, "booking_id", "left_semi").select(
        F.col("sale_id").alias("id"), "booking_id", F.lit("over_refunded").alias("problem"))
    return of_units.unionByName(no_booking).unionByName(no_seat).unionByName(over).select("problem", "id", "booking_id")


AUDIT_TICKETS_SQL = """
WITH s AS (
  SELECT s.id, s.booking_id, s.amount, (SELECT sum(r.amount) FROM refunds r WHERE r.sale_id = s.id) AS refunded
  FROM ticket_sales s),
b AS (
  SELECT b.id, b.flight_id, count(s.id) > 0 AS paid, coalesce(bool_and(coalesce(s.refunded >= s.amount, false)), false)
         AND count(s.id) > 0 AS returned
  FROM bookings b LEFT JOIN s ON s.booking_id = b.id GROUP BY b.id, b.flight_id),
u AS (
  SELECT u.id, u.booking_id, u.flight_id <> b.flight_id AS elsewhere, u.status, b.paid, b.returned
  FROM seat_units u JOIN b ON b.id = u.booking_id)
SELECT 'wrong_flight' AS problem, id, booking_id FROM u WHERE elsewhere
UNION ALL SELECT 'not_sold', id, booking_id FROM u WHERE paid AND NOT returned AND status IS DISTINCT FROM 'sold'
UNION ALL SELECT 'not_paid', id, booking_id FROM u WHERE NOT paid AND status = 'sold'
UNION ALL SELECT 'seat_kept', id, booking_id FROM u WHERE returned
UNION ALL SELECT 'no_booking', id, NULL FROM seat_units WHERE booking_id IS NULL AND status IN ('held', 'sold')
UNION ALL SELECT 'no_seat', id, id FROM b
          WHERE NOT returned AND NOT EXISTS (SELECT 1 FROM seat_units x WHERE x.booking_id = b.id)
UNION ALL SELECT 'over_refunded', id, booking_id FROM s
          WHERE refunded > amount AND EXISTS (SELECT 1 FROM bookings x WHERE x.id = s.booking_id)
"""
