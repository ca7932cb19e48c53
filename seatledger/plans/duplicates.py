"""Find and merge passenger records that belong to one person.

Desk bookings, sign-ups and provider sign-ins each create a passenger of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatledger.operators.components import components
from seatledger.session import materialize
from seatledger.tables import Change, Tables


def _compact(text: str) -> Column:
    """Lower case without spaces; null if nothing is left."""
    return F.nullif(F.replace(F.lower(text), F.lit(" ")), F.lit(""))


def _marks(t: Tables) -> DataFrame:
    """``id, kind, mark``: what identifies the person behind a passenger record."""
    digits = F.nullif(F.regexp_replace("contact_number", "[^0-9]", ""), F.lit(""))
    own = t.passengers.select("id", F.inline(F.array(
        F.struct(F.lit("passport").alias("kind"), _compact("passport").alias("mark")),
        # The number has digits only, so the first blank ends it.
        F.struct(F.lit("contact").alias("kind"), F.concat(digits, F.lit(" "), _compact("full_name")).alias("mark")))))
    emails = t.users.select(F.col("passenger_id").alias("id"), F.lit("email").alias("kind"), _compact("email").alias("mark"))
    return own.unionByName(emails.join(t.passengers.select("id"), "id", "left_semi")).filter(F.col("mark").isNotNull())


def match_duplicate_passengers(t: Tables) -> DataFrame:
    """``passenger_id, person_id, group_size`` per passenger; a person is named by the lowest passenger id.

    Records are one person when they share a passport, a linked user's email, or
    both name and contact number, directly or through other records.  Each record is
    linked to the lowest one with the same mark only, never to all of them.
    """
    marks = _marks(t)
    shared = marks.groupBy("kind", "mark").agg(F.min("id").alias("b"), F.max("id").alias("_last")).filter("b < _last")
    persons = components(marks.join(shared, ["kind", "mark"]).select(F.col("id").alias("a"), "b"))
    sizes = persons.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    found = persons.join(sizes, "component").withColumnRenamed("node", "id")
    return t.passengers.select("id").join(found, "id", "left").select(
        F.col("id").alias("passenger_id"), F.coalesce("component", "id").alias("person_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"))


# Values and passport prefixes that the application fills in where it knows nothing.
PLACEHOLDERS = ["", "N/A"]
MADE_UP_PASSPORT = "^(AUTO|GOOGLE)-"


def merge_duplicate_passengers(t: Tables) -> Change:
    """Merge each person's passenger records into the one with the lowest id, with all bookings and one user.

    Outcomes, one per person: ``id, full_name, passport, last_name, contact_number, merged, bookings, user_id``.
    Passport, last name and contact number come from the lowest id with a usable value, else they stay.
    Of several linked users the lowest id keeps the person and the others lose their passenger.  Bookings and
    users whose passenger is missing stay as they are.  ``decisions`` tells for each removed passenger
    (``removed_id``) which one replaces it (``passenger_id``).
    """
    persons = materialize(match_duplicate_passengers(t).select(F.col("passenger_id").alias("id"), "person_id"))
    moved = persons.filter("id <> person_id").select(F.col("id").alias("removed_id"), F.col("person_id").alias("passenger_id"))

    def first_usable(column: str) -> Column:
        usable = F.col(column).isNotNull() & ~F.col(column).isin(PLACEHOLDERS)
        if column == "passport":
            usable &= ~F.col(column).rlike(MADE_UP_PASSPORT)
        value = F.struct("id", F.col(column).alias("value"))
        return F.coalesce(F.min(F.when(usable, value)), F.min(value))["value"].alias(column)

    merged = t.passengers.join(persons, "id").groupBy("person_id").agg(
        F.min(F.struct("id", "full_name"))["full_name"].alias("full_name"),
        *[first_usable(c) for c in ("passport", "last_name", "contact_number")],
        (F.count(F.lit(1)) - 1).alias("merged")).withColumnRenamed("person_id", "id")

    replaced = moved.withColumnRenamed("passenger_id", "_person").withColumnRenamed("removed_id", "passenger_id")
    bookings = t.bookings.join(replaced, "passenger_id", "left").withColumn(
        "passenger_id", F.coalesce("_person", "passenger_id")).select(*t.bookings.columns)
    linked = t.users.select(F.col("id").alias("user_id"), F.col("passenger_id").alias("id")).join(persons, "id")
    owner = linked.groupBy("person_id").agg(F.min("user_id").alias("user_id"))
    placed = linked.select("user_id", "person_id").join(owner.withColumnRenamed("user_id", "_owner"), "person_id").select(
        F.col("user_id").alias("id"), F.lit(True).alias("_linked"),
        F.when(F.col("user_id") == F.col("_owner"), F.col("person_id")).alias("_person"))
    users = t.users.join(placed, "id", "left").withColumn(
        "passenger_id", F.when(F.col("_linked"), F.col("_person")).otherwise(F.col("passenger_id"))).select(*t.users.columns)

    counts = bookings.groupBy(F.col("passenger_id").alias("id")).agg(F.count(F.lit(1)).alias("bookings"))
    outcomes = merged.join(counts, "id", "left").join(owner.withColumnRenamed("person_id", "id"), "id", "left").select(
        "id", "full_name", "passport", "last_name", "contact_number", "merged",
        F.coalesce("bookings", F.lit(0).cast("long")).alias("bookings"), "user_id")
    tables = t.with_tables(passengers=merged.select(*t.passengers.columns), users=users, bookings=bookings)
    return Change(outcomes, tables, ("passengers", "users", "bookings"), decisions=moved)
