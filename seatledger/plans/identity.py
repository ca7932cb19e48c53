"""Identity tables: sign-ups, passenger links, OAuth account matching and refresh-token audits.

Passwords, token issuing and sign-in are request serving and are not here;
these jobs only do the table work those requests imply, for whole batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatledger.operators.ids import assign_ids
from seatledger.plans.lifecycle import _first_reason, _null, link_passengers_for
from seatledger.session import stored
from seatledger.sources import commands as C
from seatledger.tables import Change, Tables


def register_users(t: Tables, cmds: DataFrame | None = None) -> Change:
    """Sign-ups: a user and its passenger, unless the email (exact, case-sensitive) is taken.

    The first user of an empty table becomes ``admin``, everyone else
    ``customer``.  The passenger is named after ``name`` (or the email), with
    contact ``N/A`` when empty and passport ``AUTO-`` plus the new user id.
    """
    cmds = C.commands(t.api_requests, [C.REGISTER]) if cmds is None else cmds
    stored = t.users.select("email").distinct().withColumn("_taken", F.lit(True))
    x = cmds.join(stored, "email", "left").withColumn("_pre", _first_reason(
        (F.col("malformed"), "malformed"),
        (F.col("email") == "", "invalid"),
        (F.col("_taken").isNotNull(), "email_taken"),
    ))
    firsts = x.filter(F.col("_pre").isNull()).groupBy("email").agg(F.min("seq").alias("_first"))
    x = x.join(firsts, "email", "left").withColumn(
        "reason", F.coalesce("_pre", F.when(F.col("seq") != F.col("_first"), F.lit("email_taken"))))
    x = assign_ids(x, t.users, out="_user_id")
    x = assign_ids(x, t.passengers, out="_passenger_id")
    empty_before = t.users.agg((F.count(F.lit(1)) == 0).alias("_empty"))
    first_accept = x.filter(F.col("reason").isNull()).agg(F.min("seq").alias("_first_ok"))
    x = x.crossJoin(F.broadcast(empty_before)).crossJoin(F.broadcast(first_accept))
    role = F.when(F.col("_empty") & (F.col("seq") == F.col("_first_ok")), F.lit("admin")) \
        .otherwise(F.lit("customer"))
    x = x.withColumn("_role", F.when(F.col("reason").isNull(), role))
    made = x.filter(F.col("reason").isNull())
    passengers = t.passengers.unionByName(made.select(
        F.col("_passenger_id").alias("id"),
        F.when(F.col("name") == "", F.col("email")).otherwise(F.col("name")).alias("full_name"),
        F.concat(F.lit("AUTO-"), F.col("_user_id").cast("string")).alias("passport"),
        F.col("lastname").alias("last_name"),
        F.when(F.col("contact_number") == "", F.lit("N/A")).otherwise(F.col("contact_number"))
        .alias("contact_number")))
    users = t.users.unionByName(made.select(
        F.col("_user_id").alias("id"), "email", F.col("_role").alias("role"),
        F.col("_passenger_id").alias("passenger_id"), F.col("ts").alias("created_at")))
    outcomes = x.select("seq", "email", F.col("reason").isNull().alias("accepted"), "reason",
                        F.col("_role").alias("role"),
                        F.when(F.col("reason").isNull(), F.col("_user_id")).alias("user_id"))
    return Change(outcomes, t.with_tables(users=users, passengers=passengers),
                  ("users", "passengers"))


def link_missing_passengers(t: Tables, user_ids: list[int] | None = None) -> Change:
    """Give every chosen user without a passenger a generated passenger and link it."""
    users = t.users.select(F.col("id").alias("user_id"))
    if user_ids is not None:
        users = users.filter(F.col("user_id").isin([int(u) for u in user_ids]))
    return link_passengers_for(t, users)


def resolve_identities(t: Tables, cmds: DataFrame | None = None) -> Change:
    """OAuth sign-ins: match a known provider account, else link by email, else create a customer.

    The first request of a provider account links it; later ones are
    ``matched``.  A first request whose email belongs to a stored user, or to
    a user created by an earlier request, is ``linked``; otherwise it is
    ``created``, with a passenger whose passport is the upper-case provider,
    ``-`` and the provider's user id.
    """
    cmds = C.commands(t.api_requests, [C.OAUTH_CALLBACK]) if cmds is None else cmds
    # Stored, since every step and each of the written tables would parse the log again.
    cmds = stored(cmds.drop("body"), "sign-ins")
    ok = cmds.filter(~F.col("malformed"))
    pair = ["provider", "provider_user_id"]
    first_of_pair = ok.groupBy(*pair).agg(F.min("seq").alias("_pair_first"))
    x = ok.join(first_of_pair, pair, "inner")
    openers = x.filter(F.col("seq") == F.col("_pair_first"))
    known = t.users.groupBy("email").agg(F.min("id").alias("_stored_user"))
    openers = openers.join(known, "email", "left")
    creators = openers.filter(F.col("_stored_user").isNull()).groupBy("email").agg(
        F.min("seq").alias("_creator_seq"))
    openers = openers.join(creators, "email", "left")
    openers = assign_ids(openers, t.users, out="_new_user")
    creator_ids = openers.filter(F.col("seq") == F.col("_creator_seq")).select(
        "email", F.col("_new_user").alias("_created_user"))
    openers = openers.join(creator_ids, "email", "left").withColumn(
        "_user", F.coalesce("_stored_user", "_created_user")).withColumn(
        "outcome", F.when(F.col("_stored_user").isNotNull(), F.lit("linked"))
        .when(F.col("seq") == F.col("_creator_seq"), F.lit("created")).otherwise(F.lit("linked")))
    openers = stored(openers, "first-sign-ins")
    pair_user = openers.select(*pair, F.col("_user").alias("_pair_user"))
    decided = x.join(pair_user, pair, "inner").join(
        openers.select("seq", "outcome"), "seq", "left").select(
        "seq", "email", F.coalesce("outcome", F.lit("matched")).alias("outcome"),
        F.col("_pair_user").alias("user_id"))
    outcomes = decided.unionByName(cmds.filter(F.col("malformed")).select(
        "seq", "email", F.lit("malformed").alias("outcome"), _null("long").alias("user_id")))

    made = openers.filter(F.col("outcome") == "created")
    made = assign_ids(made, t.passengers, out="_passenger_id")
    passengers = t.passengers.unionByName(made.select(
        F.col("_passenger_id").alias("id"), F.col("email").alias("full_name"),
        F.concat(F.upper("provider"), F.lit("-"), F.col("provider_user_id")).alias("passport"),
        F.lit("").alias("last_name"), F.lit("N/A").alias("contact_number")))
    users = t.users.unionByName(made.select(
        F.col("_new_user").alias("id"), "email", F.lit("customer").alias("role"),
        F.col("_passenger_id").alias("passenger_id"), F.col("ts").alias("created_at")))
    links = openers.select(F.col("seq").alias("id"), F.col("_user").alias("user_id"), *pair,
                           F.col("ts").alias("created_at"))
    return Change(outcomes, t.with_tables(users=users, passengers=passengers, oauth_accounts=links),
                  ("users", "passengers", "oauth_accounts"), decisions=links)


def token_hash(text: Column) -> Column:
    """SHA-256 of the token's UTF-8 text, as the 32 stored bytes."""
    return F.unhex(F.sha2(text, 256))


def _day(column: str, bucket_seconds: int) -> Column:
    return F.floor(F.unix_micros(F.col(column)) / F.lit(bucket_seconds * 1_000_000)).cast("long")


def next_event_at_or_after(probes: DataFrame, events: DataFrame, key: str, probe_time: str,
                           event_time: str, out: str, probe_id: str,
                           bucket_seconds: int = 86400) -> DataFrame:
    """Add ``out`` to each probe: the earliest event of the same ``key`` at or after ``probe_time``.

    An as-of lookup that never pairs every probe with every event of its key.
    Probes and events are merged and cut into ``(key, day)`` groups: inside a
    day a suffix minimum over the time-ordered rows answers directly (a probe
    sorts before an event at the same instant); otherwise the answer is the
    first event of the nearest later day, a suffix minimum over a table with
    one row per ``(key, day)``.  ``key`` must be non-null in both inputs and
    ``probe_id`` unique among the probes.
    """
    tagged = probes.withColumn("_probe_id", F.col(probe_id))
    merged = tagged.select(F.col(key).alias("_k"), F.col(probe_time).alias("_t"),
                           F.lit(0).alias("_kind"), "_probe_id").unionByName(
        events.select(F.col(key).alias("_k"), F.col(event_time).alias("_t"), F.lit(1).alias("_kind"),
                      F.lit(None).cast(tagged.schema["_probe_id"].dataType).alias("_probe_id")))
    merged = merged.filter(F.col("_t").isNotNull()).withColumn("_d", _day("_t", bucket_seconds))
    event_t = F.when(F.col("_kind") == 1, F.col("_t"))
    within = Window.partitionBy("_k", "_d").orderBy("_t", "_kind") \
        .rowsBetween(Window.currentRow, Window.unboundedFollowing)
    merged = merged.withColumn("_same_day", F.min(event_t).over(within))
    days = merged.groupBy("_k", "_d").agg(F.min(event_t).alias("_first_event"))
    later = Window.partitionBy("_k").orderBy("_d").rowsBetween(1, Window.unboundedFollowing)
    days = days.withColumn("_later_day", F.min("_first_event").over(later)).select(
        "_k", "_d", "_later_day")
    found = merged.filter(F.col("_kind") == 0).join(days, ["_k", "_d"], "left").select(
        "_probe_id", F.coalesce("_same_day", "_later_day").alias(out))
    return tagged.join(found, "_probe_id", "left").drop("_probe_id")


def audit_token_use(t: Tables, uses: DataFrame | None = None,
                    logouts: DataFrame | None = None) -> DataFrame:
    """Label every refresh-token use: malformed, unknown, replayed, revoked, expired or accepted.

    A token works once, strictly before ``expires_at``, and not after it was
    revoked or its user logged out at or after its issue.  A use is replayed
    when an earlier use of the same token was accepted.
    """
    uses = C.commands(t.api_requests, [C.TOKEN_REFRESH]) if uses is None else uses
    logouts = C.request_rows(t.api_requests, [C.LOGOUT]) if logouts is None else logouts
    tokens = t.refresh_tokens.groupBy("token_hash").agg(
        F.min_by(F.struct("id", "user_id", "created_at", "expires_at", "revoked_at"), "id").alias("_t")
    ).select("token_hash", "_t.*")
    tokens = next_event_at_or_after(
        tokens,
        logouts.filter(F.col("actor_user_id").isNotNull()).select(
            F.col("actor_user_id").alias("user_id"), F.col("ts").alias("_logout_ts")),
        "user_id", "created_at", "_logout_ts", "_next_logout", probe_id="id")
    bad = F.col("malformed") | (F.col("refresh_token") == "")
    x = uses.withColumn("token_hash", F.when(~bad, token_hash(F.col("refresh_token"))))         .join(tokens, "token_hash", "left")
    unknown = F.col("id").isNull() | (F.col("ts") < F.col("created_at"))
    revoked = (F.col("revoked_at") <= F.col("ts")) | (F.col("_next_logout") <= F.col("ts"))
    expired = F.col("ts") >= F.col("expires_at")
    x = x.withColumn("_bad", bad).withColumn("_unknown", ~bad & unknown) \
        .withColumn("_revoked", F.coalesce(revoked, F.lit(False))) \
        .withColumn("_expired", F.coalesce(expired, F.lit(False)))
    eligible = x.filter(~F.col("_bad") & ~F.col("_unknown") & ~F.col("_revoked") & ~F.col("_expired"))
    first_ok = eligible.groupBy(F.col("id").alias("_tid")).agg(F.min("seq").alias("_accepted_seq"))
    x = x.join(first_ok, F.col("id") == F.col("_tid"), "left")
    label = _first_reason(
        (F.col("_bad"), "malformed"),
        (F.col("_unknown"), "unknown"),
        (F.col("_accepted_seq") < F.col("seq"), "replayed"),
        (F.col("_revoked"), "revoked"),
        (F.col("_expired"), "expired"),
    )
    x = x.withColumn("label", F.coalesce(label, F.lit("accepted")))
    known = ~F.col("label").isin("malformed", "unknown")
    return x.select("seq", F.when(known, F.col("id")).alias("token_id"),
                    F.when(known, F.col("user_id")).alias("user_id"), "label")


LINK_MISSING_PASSENGERS_SQL = """
WITH u AS (SELECT id AS user_id, 'AUTO-LINK-' || CAST(id AS VARCHAR) AS passport
           FROM users WHERE passenger_id IS NULL),
hw AS (SELECT coalesce(max(id), 0) AS hw FROM passengers),
f AS (SELECT min(user_id) AS first_user FROM u)
SELECT u.user_id, u.passport, u.passport NOT IN (SELECT passport FROM passengers) AS linked,
       CASE WHEN u.passport NOT IN (SELECT passport FROM passengers)
            THEN CAST(hw.hw + u.user_id - f.first_user + 1 AS BIGINT) END AS passenger_id
FROM u, hw, f
"""
