"""How flights fill up: booking curves of all flights, and forecasts for upcoming ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatledger.functions.timerange import parse_bound
from seatledger.schema import MONEY_SUM
from seatledger.tables import Tables

DAY = 86_400 * 1_000_000


def _days_between(earlier: Column, later: Column) -> Column:
    """Days of 24 hours from one time to the other, with their fraction."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(DAY)


def booking_curve(t: Tables) -> DataFrame:
    """Per flight and day before departure with a booking or sale: that day's bookings and running totals.

    Columns: ``flight_id, days_before, new_bookings, bookings, sales, revenue``.  Day 0
    is the last 24 hours, -1 the first day after departure.  Revenue is gross.
    Events are summed per flight and day first, so a window sees one row a day.
    """
    flights = t.flights.filter(F.col("departure_time").isNotNull()).select(F.col("id").alias("flight_id"), "departure_time")
    bookings = t.bookings.select("flight_id", F.col("id").alias("booking_id"), "created_at")
    sold = t.ticket_sales.select("booking_id", "created_at", "amount").join(
        bookings.select("booking_id", "flight_id"), "booking_id")
    events = bookings.select("flight_id", "created_at", F.lit(1).alias("_booked"), F.lit(0).alias("_sold"),
                             F.lit(0).cast(MONEY_SUM).alias("_paid")).unionByName(
        sold.select("flight_id", "created_at", F.lit(0).alias("_booked"), F.lit(1).alias("_sold"),
                    F.col("amount").cast(MONEY_SUM).alias("_paid")))
    days = events.join(flights, "flight_id").groupBy(
        "flight_id", F.floor(_days_between(F.col("created_at"), F.col("departure_time"))).cast("int").alias("days_before")
    ).agg(*[F.sum(c).alias(c) for c in ("_booked", "_sold", "_paid")])
    so_far = Window.partitionBy("flight_id").orderBy(F.desc("days_before")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return days.select(
        "flight_id", "days_before", F.col("_booked").alias("new_bookings"), F.sum("_booked").over(so_far).alias("bookings"),
        F.sum("_sold").over(so_far).alias("sales"), F.sum("_paid").over(so_far).cast(MONEY_SUM).alias("revenue"))


BOOKING_CURVE_SQL = """
WITH e AS (
  SELECT b.flight_id, b.created_at, 1 AS booked, 0 AS sold, 0 AS paid FROM bookings b
  UNION ALL
  SELECT b.flight_id, s.created_at, 0, 1, s.amount FROM ticket_sales s JOIN bookings b ON b.id = s.booking_id),
d AS (
  SELECT e.flight_id, CAST(floor((epoch_us(f.departure_time) - epoch_us(e.created_at)) / 86400000000) AS INT) AS days_before,
         sum(booked) AS booked, sum(sold) AS sold, sum(paid) AS paid
  FROM e JOIN flights f ON f.id = e.flight_id WHERE f.departure_time IS NOT NULL GROUP BY 1, 2)
SELECT flight_id, days_before, CAST(booked AS BIGINT) AS new_bookings, CAST(sum(booked) OVER w AS BIGINT) AS bookings,
       CAST(sum(sold) OVER w AS BIGINT) AS sales, CAST(sum(paid) OVER w AS DECIMAL(22,2)) AS revenue
FROM d WINDOW w AS (PARTITION BY flight_id ORDER BY days_before DESC)
"""


def _pace(history: DataFrame) -> DataFrame:
    """``day, _later, _share``: of all past bookings, the share made before that day ahead of departure, and on it.

    One row for each day from 0 to the longest lead, so it is small whatever the history.
    """
    made = history.groupBy(F.greatest(F.floor("_lead"), F.lit(0)).cast("int").alias("day")).agg(F.count(F.lit(1)).alias("_n"))
    days = made.agg(F.max("day").alias("_last")).filter("_last IS NOT NULL").select(
        F.explode(F.sequence(F.lit(0), F.col("_last"))).alias("day"))
    earlier = Window.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    share = F.coalesce("_n", F.lit(0)) / F.sum("_n").over(Window.partitionBy())
    return days.join(made, "day", "left").withColumn("_share", share).withColumn(
        "_later", F.coalesce(F.sum("_share").over(earlier), F.lit(0.0))).select("day", "_later", "_share")


def forecast_bookings(t: Tables, as_of: str = "2026-09-01T00:00:00Z", trust: float = 10.0) -> DataFrame:
    """``flight_id, departure_time, booked, forecast`` for each flight that departs after ``as_of``.

    Flights that had departed by then show how early bookings come and how full a
    cabin gets.  That gives each upcoming flight an expected total, which its own bookings
    so far correct: the more of the booking period is over, the more they count.
    ``trust`` says how many bookings' worth of evidence the expected total is.
    Nothing created after ``as_of`` is read.  Without any history the forecast is
    what is booked.
    """
    now = F.lit(parse_bound(as_of))
    cabins = t.seats.filter("total_seats > 0").groupBy("flight_id").agg(F.max("total_seats").alias("_cabin"))
    flights = t.flights.filter(F.col("departure_time").isNotNull()).select(F.col("id").alias("flight_id"), "departure_time")
    known = t.bookings.filter(F.col("created_at") <= now).select("flight_id", "created_at")
    booked = flights.join(known.groupBy("flight_id").agg(F.count(F.lit(1)).alias("booked")), "flight_id", "left").join(
        cabins, "flight_id", "left").withColumn("booked", F.coalesce("booked", F.lit(0).cast("long")))
    past = F.col("departure_time") <= now
    pace = _pace(known.join(flights.filter(past), "flight_id").select(
        _days_between(F.col("created_at"), F.col("departure_time")).alias("_lead")))
    usual = booked.filter(past).agg(
        F.avg("booked").alias("_usual"),
        F.try_divide(F.sum(F.when(F.col("_cabin").isNotNull(), F.col("booked"))), F.sum("_cabin")).alias("_fill"))
    left = _days_between(now, F.col("departure_time"))
    # The share of its bookings that a flight has by now; none if it departs later than anyone ever booked ahead.
    done = F.coalesce(F.col("_later") + F.col("_share") * (F.col("day") + 1 - left), F.lit(0.0))
    expected = F.coalesce(F.col("_cabin") * F.col("_fill"), F.col("_usual"))
    rest = (1 - F.col("_done")) * F.try_divide(
        F.col("booked") + F.lit(trust), F.col("_done") + F.try_divide(F.lit(trust), F.col("_expected")))
    return (
        booked.filter(~past).withColumn("day", F.floor(left).cast("int")).join(pace, "day", "left")
        .crossJoin(F.broadcast(usual))
        .withColumn("_done", done).withColumn("_expected", expected)
        .select("flight_id", "departure_time", "booked",
                (F.col("booked") + F.greatest(F.coalesce(rest, F.lit(0.0)), F.lit(0.0))).alias("forecast"))
    )
