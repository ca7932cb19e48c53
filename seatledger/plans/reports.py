"""Revenue and occupancy reports.

Revenue is gross: no report subtracts refunds.  Every report aggregates the
fact tables before joining dimensions, so a flight's row never multiplies and
the big join (sales to bookings, on the unique booking id) carries only the
columns it needs.  Time ranges are inclusive and filter the stored
``created_at`` column, so they reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatledger.functions.timerange import utc_date, within_range
from seatledger.schema import MONEY_SUM
from seatledger.tables import Tables


def _zero_money():
    return F.lit(0).cast(MONEY_SUM)


def sales_in_range(t: Tables, start=None, end=None) -> DataFrame:
    """Sales with ``start <= created_at <= end``; both bounds optional and inclusive."""
    return within_range(t.ticket_sales, start, end)


def sales_summary(t: Tables, start=None, end=None) -> DataFrame:
    """Exactly one row: number and gross sum of the sales in range (0 and 0.00 when none)."""
    sales = sales_in_range(t, start, end)
    return sales.agg(
        F.count(F.lit(1)).alias("sales_count"),
        F.coalesce(F.sum("amount"), _zero_money()).cast(MONEY_SUM).alias("sales_sum"),
    )


def _sales_per_flight(t: Tables, start=None, end=None) -> DataFrame:
    """``flight_id, sales_count, revenue_sum`` of the sales in range whose booking exists."""
    sales = sales_in_range(t, start, end).select(F.col("booking_id"), "amount")
    bookings = t.bookings.select(F.col("id").alias("booking_id"), "flight_id")
    return (
        sales.join(bookings, "booking_id", "inner")
        .groupBy("flight_id")
        .agg(F.count(F.lit(1)).alias("sales_count"),
             F.sum("amount").cast(MONEY_SUM).alias("revenue_sum"))
    )


def sales_by_flight(t: Tables, start=None, end=None) -> DataFrame:
    """Gross sales count and revenue per flight for sales in range."""
    return _sales_per_flight(t, start, end).select("flight_id", "sales_count", "revenue_sum")


def sales_by_airline(t: Tables, start=None, end=None) -> DataFrame:
    """Gross sales per airline code for sales in range, ordered by code.

    Sales are first summed per flight, so the join to flights and airlines sees
    one row per flight rather than one per sale.
    """
    per_flight = _sales_per_flight(t, start, end)
    flights = t.flights.select(F.col("id").alias("flight_id"), "airline_id")
    airlines = t.airlines.select(F.col("id").alias("airline_id"), F.col("code").alias("airline_code"))
    return (
        per_flight.join(flights, "flight_id", "inner")
        .join(airlines, "airline_id", "inner")
        .groupBy("airline_code")
        .agg(F.sum("sales_count").cast("long").alias("sales_count"),
             F.sum("revenue_sum").cast(MONEY_SUM).alias("sum_amount"))
        .orderBy("airline_code")
    )


def seat_status_counts(t: Tables) -> DataFrame:
    """Per flight with units: units whose status is exactly available, held or sold, and all units."""
    s = F.col("status")
    return t.seat_units.groupBy("flight_id").agg(
        F.count_if(s == "available").cast("long").alias("available"),
        F.count_if(s == "held").cast("long").alias("held"),
        F.count_if(s == "sold").cast("long").alias("sold"),
        F.count(F.lit(1)).alias("total"),
    )


def flight_occupancy(t: Tables, start=None, end=None) -> DataFrame:
    """Every flight with an existing airline: unit counts by exact status and gross sales in range.

    Units and sales are aggregated separately and then left-joined to the
    flights, so neither multiplies the other; missing counts become zeros.
    """
    units = seat_status_counts(t)
    sales = _sales_per_flight(t, start, end)
    flights = t.flights.select(F.col("id").alias("flight_id"), "flight_number", "airline_id")
    airlines = t.airlines.select(F.col("id").alias("airline_id"), F.col("code").alias("airline_code"))
    zero = F.lit(0).cast("long")
    return (
        flights.join(airlines, "airline_id", "inner")
        .join(units, "flight_id", "left")
        .join(sales, "flight_id", "left")
        .select(
            "flight_id", "flight_number", "airline_code",
            F.coalesce("total", zero).alias("total_seats"),
            F.coalesce("available", zero).alias("available_seats"),
            F.coalesce("held", zero).alias("held_seats"),
            F.coalesce("sold", zero).alias("sold_seats"),
            F.coalesce("revenue_sum", _zero_money()).alias("revenue_sum"),
            F.coalesce("sales_count", zero).alias("sales_count"),
        )
        .orderBy("flight_id")
    )


def refunded_totals(t: Tables) -> DataFrame:
    """Every sale with the sum of its refunds (0.00 when none)."""
    per_sale = t.refunds.groupBy("sale_id").agg(F.sum("amount").cast(MONEY_SUM).alias("refunded"))
    return (
        t.ticket_sales.select(F.col("id").alias("sale_id"))
        .join(per_sale, "sale_id", "left")
        .select("sale_id", F.coalesce("refunded", _zero_money()).alias("refunded"))
    )


def latest_refund(t: Tables) -> DataFrame:
    """Per refunded sale, the refund with the highest id (never decided by time)."""
    return t.refunds.groupBy("sale_id").agg(
        F.max("id").alias("refund_id"),
        F.max_by("amount", "id").alias("refund_amount"),
    )


SALES_SUMMARY_SQL = """
SELECT CAST(count(*) AS BIGINT) AS sales_count,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(22,2)) AS sales_sum
FROM ticket_sales
"""

SALES_IN_RANGE_SQL = "SELECT id, booking_id, amount, created_at FROM ticket_sales"

SALES_BY_FLIGHT_SQL = """
SELECT b.flight_id, CAST(count(*) AS BIGINT) AS sales_count,
       CAST(sum(s.amount) AS DECIMAL(22,2)) AS revenue_sum
FROM ticket_sales s JOIN bookings b ON b.id = s.booking_id
GROUP BY b.flight_id
"""

SALES_BY_AIRLINE_SQL = """
SELECT a.code AS airline_code, CAST(count(*) AS BIGINT) AS sales_count,
       CAST(sum(s.amount) AS DECIMAL(22,2)) AS sum_amount
FROM ticket_sales s JOIN bookings b ON b.id = s.booking_id
JOIN flights f ON f.id = b.flight_id JOIN airlines a ON a.id = f.airline_id
GROUP BY a.code ORDER BY a.code
"""

REFUNDED_TOTALS_SQL = """
SELECT s.id AS sale_id, CAST(coalesce(sum(r.amount), 0) AS DECIMAL(22,2)) AS refunded
FROM ticket_sales s LEFT JOIN refunds r ON r.sale_id = s.id GROUP BY s.id
"""

LATEST_REFUND_SQL = """
SELECT sale_id, max(id) AS refund_id, arg_max(amount, id) AS refund_amount
FROM refunds GROUP BY sale_id
"""


def daily_sales(t: Tables) -> DataFrame:
    """Per UTC day: sales and their gross amount, refunds and their amount, and the net.

    Sales count on the day they were made and refunds on the day they were
    made, so a refund of an old sale lowers the net of its own day.
    """
    sales = t.ticket_sales.groupBy(utc_date(F.col("created_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("sales_count"), F.sum("amount").cast(MONEY_SUM).alias("sales_sum"))
    refunds = t.refunds.groupBy(utc_date(F.col("created_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("refund_count"), F.sum("amount").cast(MONEY_SUM).alias("refund_sum"))
    zero = F.lit(0).cast("long")
    return (
        sales.join(refunds, "day", "full")
        .select("day", F.coalesce("sales_count", zero).alias("sales_count"),
                F.coalesce("sales_sum", _zero_money()).alias("sales_sum"),
                F.coalesce("refund_count", zero).alias("refund_count"),
                F.coalesce("refund_sum", _zero_money()).alias("refund_sum"))
        .withColumn("net_sum", (F.col("sales_sum") - F.col("refund_sum")).cast(MONEY_SUM))
        .orderBy("day")
    )


def _place(column: str) -> Column:
    return F.upper(F.trim(F.col(column)))


def route_occupancy(t: Tables) -> DataFrame:
    """Per route (origin and destination, trimmed and upper-cased): flights, units and gross sales.

    Flights without a route text are left out.  Built from the per-flight
    occupancy, so units and sales are counted separately and never multiply.
    """
    per_flight = flight_occupancy(t)
    routes = t.flights.select(F.col("id").alias("flight_id"), _place("origin").alias("origin"),
                              _place("destination").alias("destination"))
    return (
        per_flight.join(routes, "flight_id", "inner")
        .filter((F.col("origin") != "") & (F.col("destination") != ""))
        .groupBy("origin", "destination")
        .agg(F.count(F.lit(1)).alias("flights"),
             F.sum("total_seats").cast("long").alias("total_seats"),
             F.sum("sold_seats").cast("long").alias("sold_seats"),
             F.sum("held_seats").cast("long").alias("held_seats"),
             F.sum("sales_count").cast("long").alias("sales_count"),
             F.sum("revenue_sum").cast(MONEY_SUM).alias("revenue_sum"))
        .orderBy("origin", "destination")
    )


DAILY_SALES_SQL = """
WITH s AS (SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n, sum(amount) AS a
           FROM ticket_sales GROUP BY 1),
r AS (SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n, sum(amount) AS a
      FROM refunds GROUP BY 1)
SELECT coalesce(s.day, r.day) AS day, CAST(coalesce(s.n, 0) AS BIGINT) AS sales_count,
       CAST(coalesce(s.a, 0) AS DECIMAL(22,2)) AS sales_sum,
       CAST(coalesce(r.n, 0) AS BIGINT) AS refund_count,
       CAST(coalesce(r.a, 0) AS DECIMAL(22,2)) AS refund_sum,
       CAST(coalesce(s.a, 0) - coalesce(r.a, 0) AS DECIMAL(22,2)) AS net_sum
FROM s FULL JOIN r ON r.day = s.day ORDER BY 1
"""


def refund_rate_by_airline(t: Tables) -> DataFrame:
    """Per airline code and month of sale: sales, how many were refunded, and the refunded share.

    A cohort view: every refund counts against the month its sale was made,
    so a month's figures settle as its refunds come in.  Refunds are summed
    per sale first, so a sale with several refunds counts once.
    """
    per_sale = t.refunds.groupBy("sale_id").agg(F.sum("amount").alias("_refunded"))
    bookings = t.bookings.select(F.col("id").alias("booking_id"), "flight_id")
    flights = t.flights.select(F.col("id").alias("flight_id"), "airline_id")
    airlines = t.airlines.select(F.col("id").alias("airline_id"), F.col("code").alias("airline_code"))
    sales = (
        t.ticket_sales.select(F.col("id").alias("sale_id"), "booking_id", "amount",
                              F.trunc(utc_date(F.col("created_at")), "month").alias("month"))
        .join(per_sale, "sale_id", "left")
        .join(bookings, "booking_id", "inner").join(flights, "flight_id", "inner")
        .join(airlines, "airline_id", "inner")
    )
    rates = sales.groupBy("airline_code", "month").agg(
        F.count(F.lit(1)).alias("sales_count"),
        F.count("_refunded").alias("refunded_sales"),
        F.sum("amount").cast(MONEY_SUM).alias("sales_sum"),
        F.coalesce(F.sum("_refunded"), _zero_money()).cast(MONEY_SUM).alias("refunded_sum"))
    return rates.select(
        "airline_code", "month", "sales_count", "refunded_sales", "sales_sum", "refunded_sum",
        (F.col("refunded_sales") / F.col("sales_count")).alias("refunded_share"),
        F.when(F.col("sales_sum") > 0, (F.col("refunded_sum") / F.col("sales_sum")).cast("double"))
        .alias("revenue_refunded_share"),
    ).orderBy("airline_code", "month")


REFUND_RATE_BY_AIRLINE_SQL = """
WITH r AS (SELECT sale_id, sum(amount) AS refunded FROM refunds GROUP BY sale_id),
s AS (
  SELECT a.code AS airline_code, CAST(date_trunc('month', s.created_at AT TIME ZONE 'UTC') AS DATE) AS month,
         s.amount, r.refunded
  FROM ticket_sales s LEFT JOIN r ON r.sale_id = s.id
  JOIN bookings b ON b.id = s.booking_id JOIN flights f ON f.id = b.flight_id
  JOIN airlines a ON a.id = f.airline_id)
SELECT airline_code, month, CAST(count(*) AS BIGINT) AS sales_count,
       CAST(count(refunded) AS BIGINT) AS refunded_sales,
       CAST(sum(amount) AS DECIMAL(22,2)) AS sales_sum,
       CAST(coalesce(sum(refunded), 0) AS DECIMAL(22,2)) AS refunded_sum,
       count(refunded) / count(*) AS refunded_share,
       CASE WHEN sum(amount) > 0 THEN CAST(coalesce(sum(refunded), 0) AS DOUBLE) / CAST(sum(amount) AS DOUBLE) END
         AS revenue_refunded_share
FROM s GROUP BY 1, 2 ORDER BY 1, 2
"""
