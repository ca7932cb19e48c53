"""Ticket money that is owed to passengers until their flight is completed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatledger.functions.timerange import utc_date
from seatledger.schema import MONEY_SUM
from seatledger.tables import Tables


def _month(time: str) -> Column:
    """The first day of the UTC calendar month."""
    return F.trunc(utc_date(F.col(time)), "month")


def _movements(t: Tables) -> DataFrame:
    """``flight_id, month, sold, refunded``: ticket money by flight and month."""
    nothing = F.lit(0).cast(MONEY_SUM)
    sales = t.ticket_sales.select("booking_id", _month("created_at").alias("month"), "amount", nothing.alias("back"))
    refunds = t.refunds.select("sale_id", _month("created_at").alias("month"), F.col("amount").alias("back")).join(
        t.ticket_sales.select(F.col("id").alias("sale_id"), "booking_id"), "sale_id")
    money = sales.unionByName(refunds.select("booking_id", "month", nothing.alias("amount"), "back"))
    return money.join(t.bookings.select(F.col("id").alias("booking_id"), "flight_id"), "booking_id").groupBy(
        "flight_id", "month").agg(F.sum("amount").alias("sold"), F.sum("back").alias("refunded"))


def unearned_revenue(t: Tables) -> DataFrame:
    """Monthly statement per airline: ticket money owed at first, sold, refunded, earned, and still owed.

    Columns: ``airline_id, airline_code, month, opening, sold, refunded, earned, closing``.  Money is earned in
    the month its flight is completed, or in its own month if that is later, so a refund after completion lowers
    what is earned.  An airline's months run from its first sale or refund to the last month in which any
    airline had a sale, refund or completion.  Money that leads to no stored airline is left out.
    """
    airlines = t.airlines.select(F.col("id").alias("airline_id"), F.col("code").alias("airline_code"))
    flights = t.flights.join(airlines, "airline_id", "left_semi").select(
        F.col("id").alias("flight_id"), "airline_id", F.when(F.col("is_completed"), _month("completed_at")).alias("done"))
    moved = _movements(t).join(flights, "flight_id")
    none = F.lit(0).cast(MONEY_SUM)
    # One row for the month the money moved and one for the month it is earned.
    entries = moved.select("airline_id", F.inline(F.array(
        F.struct("month", "sold", "refunded", none.alias("earned")),
        F.struct(F.when(F.col("done").isNotNull(), F.greatest("month", "done")).alias("month"), none.alias("sold"),
                 none.alias("refunded"), (F.col("sold") - F.col("refunded")).cast(MONEY_SUM).alias("earned")))))
    monthly = entries.filter(F.col("month").isNotNull()).groupBy("airline_id", "month").agg(
        *[F.sum(c).alias(c) for c in ("sold", "refunded", "earned")])
    last = monthly.select("month").unionByName(flights.select(F.col("done").alias("month"))).agg(F.max("month").alias("last"))
    months = monthly.groupBy("airline_id").agg(F.min("month").alias("first")).crossJoin(F.broadcast(last)).select(
        "airline_id", F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    owed = F.sum(F.col("sold") - F.col("refunded") - F.col("earned")).over(
        Window.partitionBy("airline_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    filled = months.join(monthly, ["airline_id", "month"], "left").na.fill(0, ["sold", "refunded", "earned"])
    statement = filled.withColumn("closing", owed).withColumn(
        "opening", F.col("closing") - F.col("sold") + F.col("refunded") + F.col("earned"))
    return statement.join(airlines, "airline_id").select(
        "airline_id", "airline_code", "month",
        *[F.col(c).cast(MONEY_SUM).alias(c) for c in ("opening", "sold", "refunded", "earned", "closing")])
