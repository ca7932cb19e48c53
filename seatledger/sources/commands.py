"""The raw request log as typed, de-duplicated commands.

Each row of ``api_requests`` is one HTTP request.  A command is the request's
body bound to the fields its route expects, with the same rules the
application's JSON binding applies:

* the body must be a JSON object, except for routes whose body is ignored;
* unknown fields are ignored, absent or ``null`` fields take the zero value
  (``0``, ``''``, ``false``, an empty list);
* a known field of the wrong JSON type (``"12"`` or ``1.5`` for an id, a
  string for an amount) makes the whole request malformed.

Bodies are parsed once into a ``VARIANT`` and their JSON types read with
``schema_of_variant``, so the check stays inside the JVM.  Repeated deliveries
share a ``seq`` and are identical, so one copy per ``seq`` is kept.  Processing
order is ``seq``, never ``ts``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seatledger.operators.ranking import BUCKET, in_buckets
from seatledger.schema import MONEY

# Routes, as method and path template.
AIRLINE_CREATE = "POST /api/airlines"
AIRLINE_UPDATE = "PUT /api/airlines/:id"
AIRLINE_DELETE = "DELETE /api/airlines/:id"
TARIFF_CREATE = "POST /api/tariffs"
TARIFF_UPDATE = "PUT /api/tariffs/:id"
TARIFF_DELETE = "DELETE /api/tariffs/:id"
PASSENGER_CREATE = "POST /api/passengers"
PASSENGER_UPDATE = "PUT /api/passengers/:id"
PASSENGER_DELETE = "DELETE /api/passengers/:id"
FLIGHT_CREATE = "POST /api/flights"
FLIGHT_UPDATE = "PUT /api/flights/:id"
FLIGHT_DELETE = "DELETE /api/flights/:id"
FLIGHT_COMPLETED = "PUT /api/admin/flights/:id/completed"
USER_ROLE = "PUT /api/admin/users/:id/role"
BOOK = "POST /api/bookings"
CUSTOMER_BOOK = "POST /api/customer/bookings"
PAY = "POST /api/sales"
CUSTOMER_PAY = "POST /api/customer/bookings/:id/pay"
CART_PAY = "POST /api/customer/cart/pay"
CART_REMOVE = "POST /api/customer/cart/remove"
REFUND = "POST /api/refunds"
CUSTOMER_REFUND = "POST /api/customer/sales/:id/refund"
PROFILE_UPDATE = "PUT /api/customer/profile"
REGISTER = "POST /api/auth/register"
OAUTH_CALLBACK = "GET /api/auth/oauth/google/callback"
TOKEN_REFRESH = "POST /api/auth/refresh"
LOGOUT = "POST /api/auth/logout"
REPORT_CREATE = "POST /api/reports"
REPORT_SALES_BY_AIRLINE = "POST /api/reports/generate/sales-by-airline"
REPORT_FLIGHT_OCCUPANCY = "POST /api/reports/generate/flight-occupancy"

# JSON kinds a field can be bound to.
ID, NUMBER, TEXT, FLAG, ID_LIST, ANY_JSON, TIME = "id", "number", "text", "flag", "ids", "json", "time"

_FLIGHT_BODY = {
    "flight_number": TEXT, "airline_id": ID, "tariff_id": ID, "total_seats": ID,
    "available_seats": ID, "origin": TEXT, "destination": TEXT,
    "departure_time": TIME, "arrival_time": TIME,
}

BODY_FIELDS: dict[str, dict[str, str]] = {
    AIRLINE_CREATE: {"name": TEXT, "code": TEXT},
    AIRLINE_UPDATE: {"name": TEXT, "code": TEXT},
    TARIFF_CREATE: {"name": TEXT, "price": NUMBER},
    TARIFF_UPDATE: {"name": TEXT, "price": NUMBER},
    PASSENGER_CREATE: {"full_name": TEXT, "passport": TEXT},
    PASSENGER_UPDATE: {"full_name": TEXT, "passport": TEXT},
    FLIGHT_CREATE: _FLIGHT_BODY,
    FLIGHT_UPDATE: _FLIGHT_BODY,
    FLIGHT_COMPLETED: {"is_completed": FLAG},
    USER_ROLE: {"role": TEXT},
    BOOK: {"passenger_id": ID, "flight_id": ID},
    CUSTOMER_BOOK: {"flight_id": ID},
    PAY: {"booking_id": ID},
    CART_PAY: {"booking_ids": ID_LIST},
    CART_REMOVE: {"booking_ids": ID_LIST},
    REFUND: {"sale_id": ID, "amount": NUMBER},
    CUSTOMER_REFUND: {"amount": NUMBER},
    PROFILE_UPDATE: {"name": TEXT, "lastname": TEXT, "contact_number": TEXT},
    REGISTER: {"email": TEXT, "password": TEXT, "name": TEXT, "lastname": TEXT,
               "contact_number": TEXT},
    OAUTH_CALLBACK: {"provider": TEXT, "provider_user_id": TEXT, "email": TEXT},
    TOKEN_REFRESH: {"refresh_token": TEXT},
    REPORT_CREATE: {"report_type": TEXT, "payload": ANY_JSON},
    REPORT_SALES_BY_AIRLINE: {"from": TIME, "to": TIME},
    REPORT_FLIGHT_OCCUPANCY: {"from": TIME, "to": TIME},
}

# Routes whose body is never read.
BODYLESS = [AIRLINE_DELETE, TARIFF_DELETE, PASSENGER_DELETE, FLIGHT_DELETE, LOGOUT, CUSTOMER_PAY]

ALL_ROUTES = sorted(set(BODY_FIELDS) | set(BODYLESS))

_INTS = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_ACCEPTED_JSON_TYPES = {
    ID: ["VOID", *_INTS],
    NUMBER: ["VOID", *_INTS, "FLOAT", "DOUBLE"],
    TEXT: ["VOID", "STRING"],
    TIME: ["VOID", "STRING"],
    FLAG: ["VOID", "BOOLEAN"],
    ID_LIST: ["VOID", *[f"ARRAY<{kind}>" for kind in ("VOID", *_INTS)]],
}

# RFC 3339 date-time with a mandatory 'T', seconds and offset.
RFC3339_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$"

_SPARK_TYPES = {
    ID: T.LongType(), NUMBER: MONEY, TEXT: T.StringType(), TIME: T.TimestampType(),
    FLAG: T.BooleanType(), ID_LIST: T.ArrayType(T.LongType()), ANY_JSON: T.StringType(),
}


def _defaults(kind: str) -> Column | None:
    return {
        ID: F.lit(0).cast("long"),
        NUMBER: F.lit(0).cast(MONEY),
        TEXT: F.lit(""),
        FLAG: F.lit(False),
        ID_LIST: F.array().cast(T.ArrayType(T.LongType())),
    }.get(kind)


def request_rows(api_requests: DataFrame, routes: Iterable[str] | None = None) -> DataFrame:
    """Requests of the given routes, one row per ``seq``.

    The route filter is applied first, so it reaches the Parquet scan and only
    the selected routes are shuffled for de-duplication.  They are dealt out first, since nearly all
    are single: sorting and combining them before the shuffle too would not make them fewer.
    """
    df = api_requests
    if routes is not None:
        df = df.filter(F.col("route").isin(list(routes)))
    return df.repartition("seq").dropDuplicates(["seq"])


def _extract(field: str, kind: str) -> Column:
    """The field's value in its Spark type, null when absent, JSON null or not bindable."""
    path = f"$.{field}"
    if kind == ID:
        return F.expr(f"try_variant_get(_body, '{path}', 'bigint')")
    if kind == NUMBER:
        exact = F.expr(f"try_variant_get(_body, '{path}', 'decimal(38,18)')")
        return F.round(exact, 2).try_cast(MONEY)
    if kind in (TEXT, TIME):
        return F.expr(f"try_variant_get(_body, '{path}', 'string')")
    if kind == FLAG:
        return F.expr(f"try_variant_get(_body, '{path}', 'boolean')")
    if kind == ID_LIST:
        raw = F.expr(f"try_variant_get(_body, '{path}', 'array<bigint>')")
        return F.transform(raw, lambda x: F.coalesce(x, F.lit(0).cast("long")))
    return F.expr(f"to_json(variant_get(_body, '{path}', 'variant'))")


def _field_problem(field: str, kind: str) -> Column:
    """Null when the field binds, else why not; reads the staged ``_t_``/``_x_`` columns."""
    if kind == ANY_JSON:
        return F.lit(None).cast("string")
    jtype, value = F.col(f"_t_{field}"), F.col(f"_x_{field}")
    accepted = jtype.isin(_ACCEPTED_JSON_TYPES[kind])
    if kind == NUMBER:
        accepted = accepted | jtype.startswith("DECIMAL(")
    problem = F.when(jtype.isNotNull() & ~accepted, F.lit(f"wrong_type:{field}"))
    if kind == TIME:
        problem = problem.when(value.isNotNull() & (~value.rlike(RFC3339_PATTERN) | F.try_to_timestamp(value).isNull()),
                               F.lit(f"bad_time:{field}"))
    if kind == NUMBER:
        problem = problem.when((jtype != "VOID") & value.isNull(), F.lit(f"out_of_range:{field}"))
    return problem


def typed_commands(requests: DataFrame, routes: Iterable[str]) -> DataFrame:
    """Bind each request's body to its route's fields.

    Adds ``malformed`` and ``malformed_reason`` and one typed column per body
    field of the given routes.  A field is null when the request is malformed
    or its route does not carry that field; otherwise absent values take the
    zero value of their kind.  Each distinct field is typed once and the
    per-route checks read those staged columns, which keeps generated code small.
    """
    routes = list(routes)
    fields: dict[str, str] = {}
    for route in routes:
        fields.update(BODY_FIELDS.get(route, {}))
    route = F.col("route")
    carriers = {f: [r for r in routes if f in BODY_FIELDS.get(r, {})] for f in fields}

    def only_for(field: str, value: Column) -> Column:
        # a field is typed only on the routes that carry it
        return F.when(route.isin(carriers[field]), value)

    staged = requests.withColumn("_body", F.try_parse_json("body")).select(
        "*",
        # Valid JSON that starts with a brace is an object, so that most bodies need no closer look.
        F.when(F.col("body").startswith("{"), "OBJECT<").otherwise(F.schema_of_variant("_body")).alias("_top"),
        *[only_for(f, F.expr(f"schema_of_variant(variant_get(_body, '$.{f}', 'variant'))"))
          .alias(f"_t_{f}") for f, k in fields.items() if k != ANY_JSON],
        *[only_for(f, _extract(f, k)).alias(f"_x_{f}") for f, k in fields.items()],
    )
    reason = F.when(route.isin(BODYLESS), F.lit(None).cast("string"))
    reason = reason.when(F.col("body").isNull() | (F.col("body") == ""), F.lit("missing_body"))
    reason = reason.when(F.col("_body").isNull(), F.lit("unparseable"))
    reason = reason.when(~F.col("_top").startswith("OBJECT<"), F.lit("not_an_object"))
    for r in routes:
        checks = [_field_problem(f, k) for f, k in BODY_FIELDS.get(r, {}).items() if k != ANY_JSON]
        if checks:
            reason = reason.when(route == r, F.coalesce(*checks, F.lit(None).cast("string")))
    checked = staged.withColumn("malformed_reason", reason.otherwise(F.lit(None).cast("string"))) \
        .withColumn("malformed", F.col("malformed_reason").isNotNull())

    typed = []
    for field, kind in fields.items():
        value = F.col(f"_x_{field}")
        if kind == TIME:
            value = F.try_to_timestamp(value)
        default = _defaults(kind)
        if default is not None:
            value = F.coalesce(value, default)
        typed.append(
            F.when(route.isin(carriers[field]) & ~F.col("malformed"), value)
            .cast(_SPARK_TYPES[kind]).alias(field)
        )
    return checked.select(*requests.columns, "malformed", "malformed_reason", *typed)


def commands(api_requests: DataFrame, routes: Iterable[str], width: int | None = None) -> DataFrame:
    """De-duplicated, typed commands of the given routes, in buckets of ``width`` seqs if that is given.

    In buckets they are ready for running totals, which sort them by ``seq`` just as finding repeated deliveries does.
    """
    routes = list(routes)
    if width is None:
        return typed_commands(request_rows(api_requests, routes), routes)
    # Bodies are bound before the requests are dealt out, so that only the fields have to be sent and sorted.
    typed = in_buckets(typed_commands(api_requests.filter(F.col("route").isin(routes)), routes), [], "seq", width)
    seq = F.struct("seq")
    repeated = F.lag(seq).over(Window.partitionBy(BUCKET).orderBy("seq")).eqNullSafe(seq)
    return typed.withColumn("_repeated", repeated).filter(~F.col("_repeated")).drop("_repeated")


READ_COMMAND_COLUMNS = ["passenger_id", "flight_id", "booking_id", "booking_ids", "sale_id", "amount"]


def typed_log(api_requests: DataFrame) -> DataFrame:
    """Every request, typed.  A route without declared fields only needs a JSON object as its body."""
    return typed_commands(request_rows(api_requests), ALL_ROUTES)


def read_commands(api_requests: DataFrame) -> DataFrame:
    """The whole log as typed commands: one row per ``seq`` with the lifecycle fields."""
    return lifecycle_fields(typed_log(api_requests))


def lifecycle_fields(typed: DataFrame) -> DataFrame:
    return typed.select(
        "seq", "ts", "route", "actor_user_id", "target_id", "malformed",
        *[F.col(c) for c in READ_COMMAND_COLUMNS],
    )


def quarantine(typed: DataFrame) -> DataFrame:
    """Malformed requests with the reason they could not be bound."""
    return typed.filter(F.col("malformed")).select(
        "seq", "ts", "route", "actor_user_id", "target_id", "body",
        F.col("malformed_reason").alias("reason"))


def write_commands(typed: DataFrame, folder: str) -> None:
    """Write well-formed commands partitioned by route, and the quarantine beside them."""
    typed.filter(~F.col("malformed")).drop("malformed", "malformed_reason", "body") \
        .write.mode("errorifexists").partitionBy("route").parquet(f"{folder}/commands")
    quarantine(typed).write.mode("errorifexists").parquet(f"{folder}/quarantine")
