"""Declared schemas of the ticketing tables.

Ids are 64-bit, money is ``decimal(12,2)``, times are UTC instants.  The
``REQUIRED`` sets list the columns that may never be null, and ``MAX_LENGTH``
the length limits of the operational database's ``VARCHAR`` columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
MONEY_SUM = T.DecimalType(22, 2)

L = T.LongType()
I = T.IntegerType()
S = T.StringType()
TS = T.TimestampType()
B = T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "airlines": _struct(("id", L), ("name", S), ("code", S)),
    "tariffs": _struct(("id", L), ("name", S), ("price", MONEY)),
    "flights": _struct(
        ("id", L), ("flight_number", S), ("airline_id", L), ("tariff_id", L),
        ("origin", S), ("destination", S), ("departure_time", TS), ("arrival_time", TS),
        ("is_completed", B), ("completed_at", TS),
    ),
    "passengers": _struct(
        ("id", L), ("full_name", S), ("passport", S), ("last_name", S), ("contact_number", S),
    ),
    "users": _struct(("id", L), ("email", S), ("role", S), ("passenger_id", L), ("created_at", TS)),
    "bookings": _struct(("id", L), ("passenger_id", L), ("flight_id", L), ("created_at", TS)),
    "seats": _struct(("id", L), ("flight_id", L), ("total_seats", I), ("available_seats", I)),
    "seat_units": _struct(
        ("id", L), ("flight_id", L), ("seat_no", S), ("status", S), ("booking_id", L),
        ("created_at", TS),
    ),
    "ticket_sales": _struct(("id", L), ("booking_id", L), ("amount", MONEY), ("created_at", TS)),
    "refunds": _struct(("id", L), ("sale_id", L), ("amount", MONEY), ("created_at", TS)),
    "refresh_tokens": _struct(
        ("id", L), ("user_id", L), ("token_hash", T.BinaryType()), ("expires_at", TS),
        ("revoked_at", TS), ("created_at", TS),
    ),
    "api_requests": _struct(
        ("seq", L), ("ts", TS), ("route", S), ("actor_user_id", L), ("target_id", L), ("body", S),
    ),
    # Derived tables: written by the lifecycle and report jobs, not part of the raw extract.
    "notifications": _struct(("id", L), ("passenger_id", L), ("message", S), ("created_at", TS)),
    "reports": _struct(("id", L), ("report_type", S), ("created_at", TS), ("payload", S)),
    "oauth_accounts": _struct(
        ("id", L), ("user_id", L), ("provider", S), ("provider_user_id", S), ("created_at", TS),
    ),
}

STORED_TABLES = [
    "airlines", "tariffs", "flights", "passengers", "users", "bookings", "seats",
    "seat_units", "ticket_sales", "refunds", "refresh_tokens", "api_requests",
]

REQUIRED: dict[str, list[str]] = {
    "airlines": ["id", "name", "code"],
    "tariffs": ["id", "name", "price"],
    "flights": ["id", "flight_number", "airline_id", "tariff_id", "origin", "destination",
                "is_completed"],
    "passengers": ["id", "full_name", "passport", "last_name", "contact_number"],
    "users": ["id", "email", "role", "created_at"],
    "bookings": ["id", "passenger_id", "flight_id", "created_at"],
    "seats": ["id", "flight_id", "total_seats", "available_seats"],
    "seat_units": ["id", "flight_id", "seat_no", "status", "created_at"],
    "ticket_sales": ["id", "booking_id", "amount", "created_at"],
    "refunds": ["id", "sale_id", "amount", "created_at"],
    "refresh_tokens": ["id", "user_id", "token_hash", "expires_at", "created_at"],
    "api_requests": ["seq", "ts", "route"],
}

# Text columns that must not be the empty string (no trimming).
NON_EMPTY = ["name", "code", "flight_number", "full_name", "passport", "email", "seat_no", "status"]

# Length limits in Unicode code points, from the VARCHAR(n) declarations.
MAX_LENGTH = {
    "code": 16, "flight_number": 32, "origin": 128, "destination": 128, "passport": 32,
    "contact_number": 32, "seat_no": 8, "status": 16, "role": 16,
}

# Money columns, whose integer part may hold at most 10 digits.
MONEY_COLUMNS = ["price", "amount"]
NON_NEGATIVE = ["amount", "price", "total_seats", "available_seats"]

VALID_ROLES = ["admin", "agent", "customer"]

# Notification texts sent to the passenger, exactly as the application sends them.
SALE_MESSAGE = "Билет оплачен. Спасибо за покупку!"
REFUND_MESSAGE = "Оформлен возврат по билету. Средства будут возвращены."

# Route text placed in an empty origin or destination of a newly created flight ("not given").
UNSPECIFIED_PLACE = "Не указано"

