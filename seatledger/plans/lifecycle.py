"""The ticket lifecycle over whole batches of requests: book, pay, cancel, refund.

Every job takes the request log, keeps its own routes, and returns one outcome
per request plus the changed tables.  The result equals handling the requests
one at a time in ``seq`` order, but each job is computed set-based:

* **Booking** only takes seats, so the k-th request of a flight that can use a
  seat gets the k-th free unit, provided k stays within both the counter and
  the free units.  Requests that cannot use a seat (unknown passenger) still
  need to know how many seats earlier requests took; a skew-safe running count
  per flight gives both numbers.
* **Payment** and **cancellation** decide per booking: the first eligible
  request wins, which is a ``min(seq)`` aggregate with map-side combining.
* **Refunds** are a fold per sale (a rejected request uses none of the cap), so
  a window sum would be wrong.  Sales whose requests cannot reach the cap are
  accepted wholesale; only sales that might exceed it are folded, in ``seq``
  order, by a Pandas function streaming over partitions sorted by sale, with
  one running total of state.

Rejection reasons are listed in the order they are checked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seatledger.operators.folds import REFUND_FOLD_SCHEMA, fold_refunds
from seatledger.operators.ids import assign_ids
from seatledger.operators.ranking import running_count
from seatledger.plans.inventory import missing_units, raise_counters
from seatledger.plans.views import derive_notifications, free_units
from seatledger.schema import MONEY
from seatledger.session import materialize
from seatledger.sources import commands as C
from seatledger.tables import Change, Tables

def _null(kind: str) -> Column:
    return F.lit(None).cast(kind)


def _first_reason(*pairs: tuple[Column, str]) -> Column:
    """The first reason whose condition holds, else null."""
    expr = None
    for cond, reason in pairs:
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr.otherwise(_null("string"))


def actor_passengers(t: Tables) -> DataFrame:
    """``actor_user_id, actor_known, actor_passenger_id`` for every user."""
    return t.users.select(F.col("id").alias("actor_user_id"), F.lit(True).alias("actor_known"),
                          F.col("passenger_id").alias("actor_passenger_id"))


def _with_actor(cmds: DataFrame, t: Tables) -> DataFrame:
    return cmds.join(actor_passengers(t), "actor_user_id", "left").withColumn(
        "actor_known", F.coalesce("actor_known", F.lit(False)))


# ====================================================================== booking

def link_passengers_for(t: Tables, user_ids: DataFrame, as_of: Column | None = None) -> Change:
    """Give each listed user that has no passenger a generated one and link it.

    The passenger is named after the email, with last name '' and contact
    'N/A'; the passport is 'AUTO-LINK-' and the user id.  A user whose
    passport is already taken stays unlinked.  Outcomes:
    ``user_id, passport, linked, passenger_id`` for every unlinked user listed.
    """
    users = t.users
    wanted = user_ids.select(F.col("user_id").alias("id")).distinct()
    unlinked = users.filter(F.col("passenger_id").isNull()).join(wanted, "id", "left_semi").select(
        F.col("id").alias("user_id"), "email",
        F.concat(F.lit("AUTO-LINK-"), F.col("id").cast("string")).alias("passport"))
    taken = t.passengers.select("passport").distinct().withColumn("_taken", F.lit(True))
    decided = unlinked.join(taken, "passport", "left").withColumn(
        "linked", F.col("_taken").isNull())
    numbered = assign_ids(decided, t.passengers, out="new_passenger_id", order="user_id")
    outcomes = numbered.select(
        "user_id", "passport", "linked",
        F.when(F.col("linked"), F.col("new_passenger_id")).alias("passenger_id"))
    created = numbered.filter("linked").select(
        F.col("new_passenger_id").alias("id"), F.col("email").alias("full_name"), "passport",
        F.lit("").alias("last_name"), F.lit("N/A").alias("contact_number"))
    passengers = t.passengers.unionByName(created)
    links = outcomes.filter("linked").select(F.col("user_id").alias("id"),
                                             F.col("passenger_id").alias("_linked"))
    new_users = (
        users.join(links, "id", "left")
        .withColumn("passenger_id", F.coalesce("passenger_id", "_linked"))
        .select(*users.columns)
    )
    return Change(outcomes, t.with_tables(passengers=passengers, users=new_users),
                  ("passengers", "users"))


def allocate(t: Tables, requests: DataFrame, repair: bool = False) -> Change:
    """Seat allocation for requests with ``seq, ts, flight_id, passenger_id, passenger_known, pre_reason``.

    The requests are materialized once, since the running count and the
    rejected branch both read them.  ``pre_reason`` carries rejections decided
    before the counter is read.  The
    remaining checks are, in order: ``no_counter``, ``sold_out`` (the counter
    has no seat left), ``no_unit`` (no free unit) and ``unknown_passenger``.
    With ``repair`` a flight whose counter still has seats but whose free units
    run out first gets its missing units, as the customer path does.
    """
    requests = materialize(requests)
    counters = t.seats.select("flight_id", F.col("available_seats").alias("_c"),
                              F.col("total_seats").alias("_total"))
    free = free_units(t).select(F.col("id").alias("unit_id"), "flight_id", "seat_no")
    free_count = free.groupBy("flight_id").agg(F.count(F.lit(1)).alias("_u"))
    if repair:
        repaired_counters = t.seats.filter(F.col("total_seats") > 0)
        extra = missing_units(repaired_counters, t.seat_units)
        extra_count = extra.groupBy("flight_id").agg(F.count(F.lit(1)).alias("_r"))
    req = (
        requests.join(counters, "flight_id", "left")
        .join(free_count, "flight_id", "left")
        .withColumn("_u", F.coalesce("_u", F.lit(0)).cast("long"))
    )
    if repair:
        req = req.join(extra_count, "flight_id", "left").withColumn(
            "_r", F.coalesce("_r", F.lit(0)).cast("long"))
    else:
        req = req.withColumn("_r", F.lit(0).cast("long"))
    req = req.withColumn("_stage", F.coalesce(
        F.col("pre_reason"), F.when(F.col("_c").isNull(), F.lit("no_counter"))))

    pool = req.filter(F.col("_stage").isNull())
    rest = req.filter(F.col("_stage").isNotNull())
    pool = running_count(pool, ["flight_id"], "seq", "_cum", flag=F.col("passenger_known"))
    c, u, r = F.col("_c"), F.col("_u"), F.col("_r")
    supply = F.when(c > u, u + r).otherwise(u)
    cap = F.greatest(F.lit(0), F.least(c.cast("long"), supply))
    j = F.col("_cum") - F.when(F.col("passenger_known"), 1).otherwise(0)
    taken = F.least(j, cap)
    pool = pool.withColumn("_reason", _first_reason(
        (c - taken <= 0, "sold_out"),
        (taken >= supply, "no_unit"),
        (~F.col("passenger_known"), "unknown_passenger"),
    )).withColumn("_j", j)

    # A flight's units are bounded by its seats, so one window per flight is safe here;
    # only the requests of a flight can be many, and those use the two-level count.
    units = free.withColumn("_kind", F.lit("stored")).withColumn(
        "_k", F.row_number().over(Window.partitionBy("flight_id").orderBy("unit_id")).cast("long"))
    if repair:
        triggered = (
            pool.filter((F.col("_j") >= F.col("_u")) & (c > u))
            .groupBy("flight_id").agg(F.min_by("ts", "seq").alias("_repair_ts"))
        )
        new_units = extra.join(triggered, "flight_id", "inner").withColumn(
            "created_at", F.col("_repair_ts")).drop("_repair_ts")
        supply_new = new_units.withColumn(
            "_nth", F.row_number().over(Window.partitionBy("flight_id").orderBy("seat_number"))) \
            .join(free_count, "flight_id", "left").select(
                F.col("id").alias("unit_id"), "flight_id", "seat_no", F.lit("repaired").alias("_kind"),
                (F.coalesce("_u", F.lit(0)) + F.col("_nth")).cast("long").alias("_k"))
        units = units.unionByName(supply_new.select(*units.columns))

    accepted = pool.filter(F.col("_reason").isNull()).withColumn("_k", F.col("_cum"))
    placed = accepted.join(units.select("flight_id", "_k", "unit_id", "seat_no"),
                           ["flight_id", "_k"], "left")
    decided = placed.select(
        "seq", "ts", "flight_id", "passenger_id", F.lit(True).alias("accepted"),
        _null("string").alias("reason"), "unit_id", "seat_no",
    ).unionByName(
        pool.filter(F.col("_reason").isNotNull()).select(
            "seq", "ts", "flight_id", "passenger_id", F.lit(False).alias("accepted"),
            F.col("_reason").alias("reason"), _null("long").alias("unit_id"), _null("string").alias("seat_no"))
    ).unionByName(
        rest.select("seq", "ts", "flight_id", "passenger_id", F.lit(False).alias("accepted"),
                    F.col("_stage").alias("reason"), _null("long").alias("unit_id"),
                    _null("string").alias("seat_no"))
    )
    decided = assign_ids(decided, t.bookings, out="_new_id")
    outcomes = decided.select(
        "seq", "accepted", "reason", "flight_id", "seat_no",
        F.when(F.col("accepted"), F.col("_new_id")).alias("booking_id"))

    made = decided.filter("accepted")
    bookings = t.bookings.unionByName(made.select(
        F.col("_new_id").alias("id"), "passenger_id", "flight_id", F.col("ts").alias("created_at")))
    holds = made.select(F.col("unit_id").alias("id"), F.col("_new_id").alias("_booking"))
    stored_units = t.seat_units
    if repair:
        stored_units = stored_units.unionByName(new_units.select(*t.seat_units.columns))
    seat_units = (
        stored_units.join(holds, "id", "left")
        .withColumn("status", F.when(F.col("_booking").isNotNull(), F.lit("held"))
                    .otherwise(F.col("status")))
        .withColumn("booking_id", F.coalesce("_booking", "booking_id"))
        .select(*t.seat_units.columns)
    )
    per_flight = made.groupBy("flight_id").agg(F.count(F.lit(1)).cast("int").alias("_taken"))
    seats = (
        t.seats.join(per_flight, "flight_id", "left")
        .withColumn("available_seats",
                    (F.col("available_seats") - F.coalesce("_taken", F.lit(0))).cast("int"))
        .select(*t.seats.columns)
    )
    return Change(outcomes, t.with_tables(bookings=bookings, seat_units=seat_units, seats=seats),
                  ("bookings", "seat_units", "seats"))


def allocate_seats(t: Tables, cmds: DataFrame | None = None) -> Change:
    """Staff bookings: ``{passenger_id, flight_id}``; no notification is sent."""
    cmds = C.commands(t.api_requests, [C.BOOK]) if cmds is None else cmds
    known = t.passengers.select(F.col("id").alias("passenger_id"), F.lit(True).alias("_known"))
    req = cmds.join(known, "passenger_id", "left").select(
        "seq", "ts", "flight_id", "passenger_id",
        F.coalesce("_known", F.lit(False)).alias("passenger_known"),
        _first_reason(
            (F.col("malformed"), "malformed"),
            ((F.col("passenger_id") <= 0) | (F.col("flight_id") <= 0), "invalid"),
        ).alias("pre_reason"))
    return allocate(t, req, repair=False)


def book_for_customers(t: Tables, cmds: DataFrame | None = None) -> Change:
    """Customer bookings ``{flight_id}`` for the signed-in user's passenger.

    An actor without a passenger is linked to a generated one first.  Unknown
    actors are rejected ``unknown_user``.  Missing units are repaired when the
    counter still has seats but no unit is free.
    """
    cmds = C.commands(t.api_requests, [C.CUSTOMER_BOOK]) if cmds is None else cmds
    cmds = _with_actor(cmds, t)
    needs_link = cmds.filter(~F.col("malformed") & F.col("actor_known")
                             & F.col("actor_passenger_id").isNull())
    linked = link_passengers_for(t, needs_link.select(F.col("actor_user_id").alias("user_id")))
    t2 = linked.tables
    links = linked.outcomes.filter("linked").select(
        F.col("user_id").alias("actor_user_id"), F.col("passenger_id").alias("_linked"))
    known = t2.passengers.select(F.col("id").alias("_pid"), F.lit(True).alias("_known"))
    req = (
        cmds.join(links, "actor_user_id", "left")
        .withColumn("passenger_id", F.coalesce("actor_passenger_id", "_linked"))
        .join(known, F.col("passenger_id") == F.col("_pid"), "left")
        .select(
            "seq", "ts", "flight_id", "passenger_id",
            F.coalesce("_known", F.lit(False)).alias("passenger_known"),
            _first_reason(
                (F.col("malformed"), "malformed"),
                (~F.col("actor_known"), "unknown_user"),
                (F.col("flight_id") <= 0, "invalid"),
            ).alias("pre_reason"))
    )
    change = allocate(t2, req, repair=True)
    return Change(change.outcomes, change.tables,
                  ("bookings", "seat_units", "seats", "passengers", "users"))


# ====================================================================== payment

def _pay_lines(t: Tables, lines: DataFrame) -> DataFrame:
    """Decide payment lines ``seq, pos, ts, route, booking_id, owner_check, actor_passenger_id, pre_reason``.

    Adds ``reason`` (null when paid), ``amount`` and the booking's
    ``passenger_id``.  Per booking the first eligible line in ``(seq, pos)``
    order is paid unless a sale already exists; later ones are ``already_paid``.
    """
    flights = t.flights.select(F.col("id").alias("flight_id"), "tariff_id")
    tariffs = t.tariffs.select(F.col("id").alias("tariff_id"), F.col("price").alias("_price"))
    priced = (
        t.bookings.select(F.col("id").alias("booking_id"), F.col("passenger_id").alias("_owner"),
                          "flight_id")
        .join(flights, "flight_id", "inner").join(tariffs, "tariff_id", "inner")
        .select("booking_id", "_owner", "_price", F.lit(True).alias("_found"))
    )
    paid = t.ticket_sales.select("booking_id").distinct().withColumn("_paid", F.lit(True))
    x = materialize(
        lines.join(priced, "booking_id", "left")
        .join(paid, "booking_id", "left")
        .withColumn("_stage", _first_reason(
            (F.col("pre_reason").isNotNull(), "pre"),
            (F.col("_found").isNull(), "not_found"),
            (F.col("owner_check") & (F.col("actor_passenger_id").isNull()
                                     | (F.col("actor_passenger_id") != F.col("_owner"))), "not_owner"),
            (F.col("_paid").isNotNull(), "already_paid"),
        ))
    )
    order = F.struct("seq", "pos")
    eligible = x.filter(F.col("_stage").isNull())
    winners = eligible.groupBy("booking_id").agg(F.min(order).alias("_win"))
    x = x.join(winners, "booking_id", "left")
    reason = F.when(F.col("_stage") == "pre", F.col("pre_reason")) \
        .when(F.col("_stage").isNotNull(), F.col("_stage")) \
        .when(order != F.col("_win"), F.lit("already_paid")) \
        .otherwise(_null("string"))
    return x.withColumn("reason", reason).withColumn(
        "amount", F.when(F.col("reason").isNull(), F.col("_price"))).withColumn(
        "passenger_id", F.col("_owner"))


def _apply_payments(t: Tables, paid: DataFrame) -> tuple[Tables, DataFrame, DataFrame]:
    """New sales for paid lines ``seq, ts, booking_id, amount, sale_id``; units of the bookings sold."""
    sales = paid.select(F.col("sale_id").alias("id"), "booking_id", "amount",
                        F.col("ts").alias("created_at"))
    sold = paid.select("booking_id", F.lit(True).alias("_sold"))
    units = (
        t.seat_units.join(sold, "booking_id", "left")
        .withColumn("status", F.when(F.col("_sold") & F.col("booking_id").isNotNull(), F.lit("sold"))
                    .otherwise(F.col("status")))
        .select(*t.seat_units.columns)
    )
    tables = t.with_tables(ticket_sales=t.ticket_sales.unionByName(sales), seat_units=units)
    notes = derive_notifications(t, sales=sales, refunds=t.refunds.limit(0))
    return tables, sales, notes


def pay_bookings(t: Tables, cmds: DataFrame | None = None) -> Change:
    """Staff ``{booking_id}`` and customer ``/bookings/:id/pay`` payments at the current tariff."""
    cmds = C.commands(t.api_requests, [C.PAY, C.CUSTOMER_PAY]) if cmds is None else cmds
    cmds = _with_actor(cmds, t)
    customer = F.col("route") == C.CUSTOMER_PAY
    booking = F.when(customer, F.col("target_id")).otherwise(F.col("booking_id"))
    lines = cmds.select(
        "seq", "ts", "route", F.lit(0).cast("long").alias("pos"), booking.alias("booking_id"),
        customer.alias("owner_check"), "actor_passenger_id",
        _first_reason(
            (F.col("malformed"), "malformed"),
            (booking.isNull() | (booking <= 0), "invalid"),
        ).alias("pre_reason"))
    decided = assign_ids(_pay_lines(t, lines), t.ticket_sales, out="_sale_id")
    outcomes = decided.select(
        "seq", F.col("reason").isNull().alias("accepted"), "reason", "booking_id", "amount",
        F.when(F.col("reason").isNull(), F.col("_sale_id")).alias("sale_id"))
    paid = decided.filter(F.col("reason").isNull()).select(
        "seq", "ts", "booking_id", "amount", F.col("_sale_id").alias("sale_id"))
    tables, _, notes = _apply_payments(t, paid)
    return Change(outcomes, tables, ("ticket_sales", "seat_units"), notes)


def _cart_lines(t: Tables, cmds: DataFrame) -> DataFrame:
    """One row per cart line with its request's rejection, if any."""
    cmds = _with_actor(cmds, t)
    request_reason = _first_reason(
        (F.col("malformed"), "malformed"),
        (F.size("booking_ids") == 0, "invalid"),
    )
    cmds = cmds.withColumn("request_reason", request_reason)
    lines = cmds.filter(F.col("request_reason").isNull()).select(
        "seq", "ts", "route", "actor_user_id", "actor_passenger_id",
        F.posexplode("booking_ids").alias("pos", "booking_id"))
    return cmds, lines.withColumn("pos", F.col("pos").cast("long"))


def _cart_outcomes(cmds: DataFrame, lines: DataFrame, done_col: str) -> DataFrame:
    """Per cart request: the done lines' booking ids in list order and the skipped count."""
    per_request = lines.groupBy("seq").agg(
        F.sort_array(F.collect_list(F.when(F.col("reason").isNull(),
                                           F.struct("pos", "booking_id")))).alias("_done"),
        F.count_if(F.col("reason").isNotNull()).cast("int").alias("skipped"))
    empty = F.array().cast(T.ArrayType(T.LongType()))
    return (
        cmds.select("seq", "request_reason").join(per_request, "seq", "left")
        .select("seq", F.col("request_reason").isNull().alias("accepted"),
                F.col("request_reason").alias("reason"),
                F.coalesce(F.transform("_done", lambda s: s["booking_id"]), empty).alias(done_col),
                F.coalesce("skipped", F.lit(0)).cast("int").alias("skipped"))
    )


def pay_carts(t: Tables, cmds: DataFrame | None = None) -> Change:
    """Cart checkout: each listed booking the customer owns is paid; failing lines are skipped."""
    cmds = C.commands(t.api_requests, [C.CART_PAY]) if cmds is None else cmds
    cmds, lines = _cart_lines(t, cmds)
    lines = lines.withColumn("owner_check", F.lit(True)).withColumn("pre_reason", _null("string"))
    decided = _pay_lines(t, lines)
    span = decided.agg(F.min("seq").alias("_first"), (F.max("pos") + 1).alias("_longest"))
    decided = decided.crossJoin(F.broadcast(span)).withColumn(
        "_order", (F.col("seq") - F.col("_first")) * F.col("_longest") + F.col("pos"))
    decided = assign_ids(decided, t.ticket_sales, out="_sale_id", order="_order")
    outcomes = _cart_outcomes(cmds, decided, "paid_booking_ids")
    paid = decided.filter(F.col("reason").isNull()).select(
        "seq", "ts", "booking_id", "amount", F.col("_sale_id").alias("sale_id"))
    tables, _, notes = _apply_payments(t, paid)
    return Change(outcomes, tables, ("ticket_sales", "seat_units"), notes)


def cancel_bookings(t: Tables, cmds: DataFrame | None = None) -> Change:
    """Remove owned, unpaid bookings from carts; their unit is freed and the counter rises."""
    cmds = C.commands(t.api_requests, [C.CART_REMOVE]) if cmds is None else cmds
    cmds, lines = _cart_lines(t, cmds)
    owners = t.bookings.select("id", F.col("id").alias("booking_id"),
                               F.col("passenger_id").alias("_owner"), "flight_id")
    paid = t.ticket_sales.select("booking_id").distinct().withColumn("_paid", F.lit(True))
    x = materialize(
        lines.join(owners.drop("id"), "booking_id", "left")
        .join(paid, "booking_id", "left")
        .withColumn("_stage", _first_reason(
            (F.col("_owner").isNull(), "not_found"),
            (F.col("actor_passenger_id").isNull()
             | (F.col("actor_passenger_id") != F.col("_owner")), "not_owner"),
            (F.col("_paid").isNotNull(), "already_paid"),
        ))
    )
    order = F.struct("seq", "pos")
    winners = x.filter(F.col("_stage").isNull()).groupBy("booking_id").agg(F.min(order).alias("_win"))
    x = x.join(winners, "booking_id", "left").withColumn(
        "reason", F.when(F.col("_stage").isNotNull(), F.col("_stage"))
        .when(order != F.col("_win"), F.lit("not_found")).otherwise(_null("string")))
    outcomes = _cart_outcomes(cmds, x, "removed_booking_ids")
    removed = x.filter(F.col("reason").isNull()).select(F.col("booking_id").alias("id"), "flight_id")
    bookings = t.bookings.join(removed.select("id"), "id", "left_anti")
    gone = removed.select(F.col("id").alias("booking_id"), F.lit(True).alias("_gone"))
    units = t.seat_units.join(gone, "booking_id", "left")
    freed = units.filter(F.col("_gone").isNotNull())
    seat_units = (
        units.withColumn("status", F.when(F.col("_gone").isNotNull(), F.lit("available"))
                         .otherwise(F.col("status")))
        .withColumn("booking_id", F.when(F.col("_gone").isNotNull(), _null("long"))
                    .otherwise(F.col("booking_id")))
        .select(*t.seat_units.columns)
    )
    per_flight = freed.groupBy("flight_id").agg(F.count(F.lit(1)).cast("int").alias("freed"))
    seats = raise_counters(t.seats, per_flight)
    return Change(outcomes, t.with_tables(bookings=bookings, seat_units=seat_units, seats=seats),
                  ("bookings", "seat_units", "seats"))


# ====================================================================== refunds

def _cents(col: Column) -> Column:
    return (col * 100).cast("long")


def decide_refunds(t: Tables, requests: DataFrame) -> DataFrame:
    """Apply the per-sale cap to ``seq, sale_id, amount, pre_reason`` requests in ``seq`` order.

    Adds ``reason`` (``not_found`` for an unknown sale, ``exceeds_sale`` when
    the cap would be passed) and ``becomes_full`` (true on the accepted
    request after which the sale first counts as fully refunded).  Sales whose
    stored refunds plus all their requests fit under the cap accept everything
    and need only skew-safe running totals; the rest are folded.
    """
    sales = t.ticket_sales.select(F.col("id").alias("sale_id"), _cents(F.col("amount")).alias("_cap"))
    stored = t.refunds.groupBy("sale_id").agg(
        _cents(F.sum("amount")).alias("_stored"), F.count(F.lit(1)).alias("_stored_n"))
    base = (
        requests.select("seq", "sale_id", _cents(F.col("amount")).alias("_cents"), "pre_reason")
        .join(sales, "sale_id", "left")
        .join(stored, "sale_id", "left")
        .withColumn("_stored", F.coalesce("_stored", F.lit(0)).cast("long"))
        .withColumn("_stored_n", F.coalesce("_stored_n", F.lit(0)).cast("long"))
        .withColumn("_stage", F.coalesce(
            F.col("pre_reason"), F.when(F.col("_cap").isNull(), F.lit("not_found"))))
    )
    pool = base.filter(F.col("_stage").isNull())
    rest = base.filter(F.col("_stage").isNotNull()).select(
        "seq", F.col("_stage").alias("reason"), F.lit(False).alias("becomes_full"))
    demand = pool.groupBy("sale_id").agg(
        F.sum("_cents").alias("_demand"),
        F.min("seq").alias("_first_seq"),
        F.max(F.when(F.col("_cents") > 0, F.col("seq"))).alias("_last_positive"))
    pool = pool.join(demand, "sale_id", "inner")
    fits = F.col("_stored") + F.col("_demand") <= F.col("_cap")

    # Every request of a sale that fits is accepted.  The total then only
    # reaches the amount at the last positive request, or, for an untouched
    # 0.00 sale, at its first request.
    reaches = F.col("_stored") + F.col("_demand") == F.col("_cap")
    untouched_zero = (F.col("_demand") == 0) & (F.col("_stored_n") == 0)
    easy_done = pool.filter(fits).select(
        "seq", _null("string").alias("reason"),
        (reaches & F.when(untouched_zero, F.col("seq") == F.col("_first_seq"))
         .otherwise(F.col("seq") == F.col("_last_positive"))).alias("becomes_full"))

    hard = pool.filter(~fits).select(
        "sale_id", "seq", F.col("_cents").alias("cents"), F.col("_stored").alias("stored_cents"),
        F.col("_cap").alias("cap_cents"), F.col("_stored_n").alias("stored_n"))
    folded = (
        hard.repartition("sale_id").sortWithinPartitions("sale_id", "seq")
        .mapInPandas(fold_refunds, REFUND_FOLD_SCHEMA)
    )
    hard_done = folded.select(
        "seq", F.when(F.col("accepted"), _null("string")).otherwise(F.lit("exceeds_sale")).alias("reason"),
        "becomes_full")
    decided = easy_done.unionByName(hard_done).unionByName(rest)
    return requests.join(decided, "seq", "inner")


def refund_batch(t: Tables, cmds: DataFrame) -> Change:
    """Staff and customer refund requests sharing one cap per sale, in ``seq`` order.

    Staff requests (``{sale_id, amount}``) are checked for ``malformed``,
    ``invalid`` and ``not_found``; customer requests (sale in the path) also
    for ``not_owner`` and ``flight_completed``.  Accepted refunds are appended
    with a notification; a refund that makes its sale fully refunded frees the
    booking's unit and returns the seat to the counter.
    """
    cmds = _with_actor(cmds, t)
    if "sale_id" not in cmds.columns:
        cmds = cmds.withColumn("sale_id", _null("long"))
    customer = F.col("route") == C.CUSTOMER_REFUND
    sale = F.when(customer, F.col("target_id")).otherwise(F.col("sale_id"))
    context = (
        t.ticket_sales.select(F.col("id").alias("_sale"), F.col("booking_id").alias("_booking"))
        .join(t.bookings.select(F.col("id").alias("_booking"), F.col("passenger_id").alias("_owner"),
                                F.col("flight_id").alias("_flight")), "_booking", "inner")
        .join(t.flights.select(F.col("id").alias("_flight"), F.col("is_completed").alias("_done")),
              "_flight", "inner")
    )
    x = cmds.withColumn("sale_id", sale).join(context, F.col("sale_id") == F.col("_sale"), "left")
    pre = _first_reason(
        (F.col("malformed"), "malformed"),
        (F.col("sale_id").isNull() | (F.col("sale_id") <= 0) | (F.col("amount") < 0), "invalid"),
        (customer & F.col("_sale").isNull(), "not_found"),
        (customer & (F.col("actor_passenger_id").isNull()
                     | (F.col("actor_passenger_id") != F.col("_owner"))), "not_owner"),
        (customer & F.col("_done"), "flight_completed"),
    )
    requests = materialize(x.select("seq", "ts", "sale_id", "amount", pre.alias("pre_reason")))
    decided = materialize(assign_ids(decide_refunds(t, requests), t.refunds, out="_refund_id"))
    accepted = decided.filter(F.col("reason").isNull())
    new_refunds = accepted.select(F.col("_refund_id").alias("id"), "sale_id", "amount",
                                  F.col("ts").alias("created_at"))
    filled = accepted.filter("becomes_full").join(
        t.ticket_sales.select(F.col("id").alias("sale_id"), "booking_id"), "sale_id", "inner")
    freed_units = filled.select("seq", "booking_id").join(
        t.seat_units.filter(F.col("booking_id").isNotNull()).select(
            F.col("id").alias("unit_id"), "booking_id", "flight_id"), "booking_id", "inner")
    freed_seq = freed_units.select("seq").distinct().withColumn("seat_freed", F.lit(True))
    outcomes = decided.join(freed_seq, "seq", "left").select(
        "seq", F.col("reason").isNull().alias("accepted"), "reason", "sale_id", "amount",
        F.coalesce("seat_freed", F.lit(False)).alias("seat_freed"),
        F.when(F.col("reason").isNull(), F.col("_refund_id")).alias("refund_id"))
    free_ids = freed_units.select(F.col("unit_id").alias("id"), F.lit(True).alias("_freed"))
    seat_units = (
        t.seat_units.join(free_ids, "id", "left")
        .withColumn("status", F.when(F.col("_freed"), F.lit("available")).otherwise(F.col("status")))
        .withColumn("booking_id", F.when(F.col("_freed"), _null("long")).otherwise(F.col("booking_id")))
        .select(*t.seat_units.columns)
    )
    per_flight = freed_units.groupBy("flight_id").agg(F.count(F.lit(1)).cast("int").alias("freed"))
    seats = raise_counters(t.seats, per_flight)
    notes = derive_notifications(t, sales=t.ticket_sales.limit(0), refunds=new_refunds)
    tables = t.with_tables(refunds=t.refunds.unionByName(new_refunds), seat_units=seat_units,
                           seats=seats)
    return Change(outcomes, tables, ("refunds", "seat_units", "seats"), notes)


def apply_refunds(t: Tables, cmds: DataFrame | None = None) -> Change:
    """Staff refunds ``{sale_id, amount}``: capped per sale; completed flights are allowed."""
    cmds = C.commands(t.api_requests, [C.REFUND]) if cmds is None else cmds
    return refund_batch(t, cmds)


def apply_customer_refunds(t: Tables, cmds: DataFrame | None = None) -> Change:
    """Customer refunds of their own sales on flights not yet completed, then the staff cap."""
    cmds = C.commands(t.api_requests, [C.CUSTOMER_REFUND]) if cmds is None else cmds
    return refund_batch(t, cmds)


def refund_amounts(t: Tables, fraction: float | None = None, cmds: DataFrame | None = None) -> DataFrame:
    """Fill in staff refund amounts.

    With ``fraction`` the amount is ``round(sale amount * fraction, 2)``;
    otherwise a positive requested amount is kept and anything else means the
    whole sale amount (not the remainder).  Unknown sales give a null amount.
    """
    cmds = C.commands(t.api_requests, [C.REFUND]) if cmds is None else cmds
    sales = t.ticket_sales.select(F.col("id").alias("sale_id"), F.col("amount").alias("_sale_amount"))
    rows = cmds.filter(~F.col("malformed")).join(sales, "sale_id", "left")
    if fraction is not None:
        share = F.round(F.col("_sale_amount") * F.lit(fraction).cast("decimal(20,10)"), 2)
        amount = F.when(F.col("_sale_amount").isNotNull(), share)
    else:
        amount = F.when(F.col("_sale_amount").isNotNull(),
                        F.when(F.col("amount") > 0, F.col("amount")).otherwise(F.col("_sale_amount")))
    return rows.select("seq", "sale_id", F.col("amount").alias("requested"),
                       amount.cast(MONEY).alias("amount"))
