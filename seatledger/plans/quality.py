"""Data quality: per-row rule checks, table constraints and the daily typed load.

Parquet enforces no key, check or reference, so these jobs state the
operational database's constraints as queries.  Every check is a filter, a
per-key count or an anti join, so each scales with its table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seatledger.operators.parts import parts_for
from seatledger.schema import MAX_LENGTH, MONEY_COLUMNS, NON_EMPTY, NON_NEGATIVE, REQUIRED, SCHEMAS
from seatledger.sources import commands as C
from seatledger.sources.parquet import read_table, table_path
from seatledger.tables import Tables

ROW_TABLES = ["airlines", "tariffs", "flights", "passengers", "users", "bookings", "seats",
              "seat_units", "ticket_sales", "refunds", "refresh_tokens"]

# Largest money value with at most 10 integer digits.
_MONEY_LIMIT = 10 ** 10


def _is_id(column: str) -> bool:
    return column == "id" or column.endswith("_id")


def row_rules(table: str) -> list[tuple[str, str, Column]]:
    """``(rule, column, failing condition)`` in check order: columns in schema order, rules per column."""
    rules = []
    required = set(REQUIRED.get(table, []))
    for field in SCHEMAS[table].fields:
        c, col = field.name, F.col(field.name)
        if c in required:
            rules.append(("missing", c, col.isNull()))
        if c in NON_EMPTY and isinstance(field.dataType, T.StringType):
            rules.append(("empty", c, col == ""))
        if _is_id(c) and isinstance(field.dataType, T.LongType):
            rules.append(("nonpositive", c, col <= 0))
        if c in NON_NEGATIVE:
            rules.append(("negative", c, col < 0))
        if c in MAX_LENGTH:
            rules.append(("too_long", c, F.char_length(col) > MAX_LENGTH[c]))
        if c in MONEY_COLUMNS:
            rules.append(("precision", c, F.abs(col) >= _MONEY_LIMIT))
    return rules


def first_failure(table: str) -> Column:
    """``'<rule>:<column>'`` of the first rule a row breaks, or null."""
    expr = None
    for rule, column, cond in row_rules(table):
        label = F.lit(f"{rule}:{column}")
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(F.lit(None).cast("string")) if expr is not None else F.lit(None).cast("string")


def validate_rows(t: Tables, table: str = "flights") -> DataFrame:
    """Every row of ``table`` with the first rule it breaks (null when valid)."""
    return t.get(table).select("id", first_failure(table).alias("reason"))


# ---------------------------------------------------------------- constraints

UNIQUE = [
    ("airlines", "code"), ("flights", "flight_number"), ("passengers", "passport"),
    ("users", "email"), ("users", "passenger_id"), ("seats", "flight_id"),
    ("seat_units", "booking_id"), ("ticket_sales", "booking_id"), ("refresh_tokens", "token_hash"),
]

FOREIGN_KEYS = [
    ("flights", "airline_id", "airlines"), ("flights", "tariff_id", "tariffs"),
    ("bookings", "passenger_id", "passengers"), ("bookings", "flight_id", "flights"),
    ("seats", "flight_id", "flights"), ("seat_units", "flight_id", "flights"),
    ("seat_units", "booking_id", "bookings"), ("ticket_sales", "booking_id", "bookings"),
    ("refunds", "sale_id", "ticket_sales"), ("users", "passenger_id", "passengers"),
    ("refresh_tokens", "user_id", "users"),
]


def _violations(df: DataFrame, table: str, name: str) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.lit(name).alias("constraint_name"),
                     F.col("id").cast("long").alias("id"))


def _duplicates(df: DataFrame, table: str, columns: list[str], name: str, parts: int) -> DataFrame:
    """Every row sharing a non-null value of ``columns`` with another row."""
    keyed = df.select(*{"id": None, **dict.fromkeys(columns)}).filter(
        F.expr(" AND ".join(f"`{c}` IS NOT NULL" for c in columns))).repartition(parts, *columns)
    repeated = keyed.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    return _violations(keyed.join(repeated.select(*columns), columns, "left_semi"), table, name)


def row_checks(table: str) -> list[tuple[str, Column]]:
    """The CHECK constraints of ``table`` as ``(name, failing condition)``."""
    return {
        "tariffs": [("price_nonnegative", F.col("price") < 0)],
        "ticket_sales": [("amount_nonnegative", F.col("amount") < 0)],
        "refunds": [("amount_nonnegative", F.col("amount") < 0)],
        "seats": [("total_nonnegative", F.col("total_seats") < 0),
                  ("available_in_range", (F.col("available_seats") < 0)
                   | (F.col("available_seats") > F.col("total_seats")))],
    }.get(table, [])


def _row_violations(df: DataFrame, table: str) -> DataFrame:
    """Required-column and check violations of one table in a single scan.

    Each row yields the names of the rules it breaks, exploded to one row each.
    """
    checks = [(f"{c}_not_null", F.col(c).isNull()) for c in REQUIRED[table]]
    checks += row_checks(table)
    names = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    return df.select(F.lit(table).alias("table_name"),
                     F.explode(F.array_compact(names)).alias("constraint_name"),
                     F.col("id").cast("long").alias("id"))


def check_constraints(t: Tables) -> DataFrame:
    """``table_name, constraint_name, id`` for every violated key, required column, check and reference.

    Row rules of a table share one scan; each unique key is one aggregate
    joined back to the rows that share a value; each reference is an anti join to the parent's ids.
    Keys are dealt into parts of a bounded number of rows.
    """
    parts_of = {table: parts_for(t.get(table)) for table in ROW_TABLES}
    parts = [_row_violations(t.get(table), table) for table in ROW_TABLES]
    for table in ROW_TABLES:
        parts.append(_duplicates(t.get(table), table, ["id"], "id_unique", parts_of[table]))
    for table, column in UNIQUE:
        parts.append(_duplicates(t.get(table), table, [column], f"{column}_unique", parts_of[table]))
    parts.append(_duplicates(t.seat_units, "seat_units", ["flight_id", "seat_no"], "flight_seat_unique",
                             parts_of["seat_units"]))
    for table, column, parent in FOREIGN_KEYS:
        child = t.get(table).filter(F.col(column).isNotNull())
        ids = t.get(parent).select(F.col("id").alias(column)).repartition(max(parts_of[table], parts_of[parent]), column)
        parts.append(_violations(child.join(ids, column, "left_anti"), table, f"{column}_fk"))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result.distinct()


# ---------------------------------------------------------------- daily load

def load_report(t: Tables) -> DataFrame:
    """Per table: rows read, repeated deliveries dropped, rows quarantined and rows kept."""
    parts = []
    for table in ROW_TABLES:
        df = t.get(table)
        parts.append(df.agg(
            F.lit(table).alias("table_name"), F.count(F.lit(1)).alias("rows_read"),
            F.lit(0).cast("long").alias("duplicates"),
            F.count(first_failure(table)).alias("quarantined")))
    log = t.api_requests
    parts.append(log.agg(
        F.lit("api_requests").alias("table_name"), F.count(F.lit(1)).alias("rows_read"),
        (F.count(F.lit(1)) - F.countDistinct("seq")).alias("duplicates"),
        F.lit(0).cast("long").alias("quarantined")))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result.withColumn("rows_written", F.col("rows_read") - F.col("duplicates") - F.col("quarantined"))


# Keys the clean tables are sorted by inside each file, so Parquet min/max
# statistics let scans filtered on them skip row groups.
CLUSTER_KEYS = {
    "bookings": ["flight_id", "id"], "seat_units": ["flight_id", "id"],
    "ticket_sales": ["booking_id"], "refunds": ["sale_id", "id"], "users": ["id"],
    "refresh_tokens": ["token_hash"],
}


def load_tables(spark, source: str, target: str, fmt: str = "parquet") -> DataFrame:
    """Daily load: typed scans, row checks, quarantine, de-duplicated log, clean tables and a report.

    Clean tables go to ``<target>/clean/<table>.parquet``, sorted within
    each file by their main lookup key (the log by route and seq), failing rows with
    their reason to ``<target>/quarantine/<table>.parquet`` and the report to
    ``<target>/load_report.parquet``.  ``target`` must be a new folder.
    """
    t = Tables(lambda name: read_table(spark, source, name, fmt))
    for table in ROW_TABLES:
        checked = t.get(table).withColumn("_reason", first_failure(table))
        clean = checked.filter(F.col("_reason").isNull()).drop("_reason")
        clean.sortWithinPartitions(*CLUSTER_KEYS.get(table, ["id"])).write.mode("errorifexists") \
            .parquet(table_path(f"{target}/clean", table))
        checked.filter(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason") \
            .write.mode("errorifexists").parquet(table_path(f"{target}/quarantine", table))
    C.request_rows(t.api_requests).sortWithinPartitions("route", "seq").write.mode("errorifexists").parquet(
        table_path(f"{target}/clean", "api_requests"))
    report = load_report(t)
    report.write.mode("errorifexists").parquet(f"{target}/load_report.parquet")
    return spark.read.parquet(f"{target}/load_report.parquet")


VALIDATE_FLIGHTS_SQL = """
SELECT id, CASE
  WHEN id IS NULL THEN 'missing:id'
  WHEN id <= 0 THEN 'nonpositive:id'
  WHEN flight_number IS NULL THEN 'missing:flight_number'
  WHEN flight_number = '' THEN 'empty:flight_number'
  WHEN length(flight_number) > 32 THEN 'too_long:flight_number'
  WHEN airline_id IS NULL THEN 'missing:airline_id'
  WHEN airline_id <= 0 THEN 'nonpositive:airline_id'
  WHEN tariff_id IS NULL THEN 'missing:tariff_id'
  WHEN tariff_id <= 0 THEN 'nonpositive:tariff_id'
  WHEN origin IS NULL THEN 'missing:origin'
  WHEN length(origin) > 128 THEN 'too_long:origin'
  WHEN destination IS NULL THEN 'missing:destination'
  WHEN length(destination) > 128 THEN 'too_long:destination'
  WHEN is_completed IS NULL THEN 'missing:is_completed'
END AS reason
FROM flights
"""

CHECK_CONSTRAINTS_SQL = """
WITH v(table_name, constraint_name, id) AS (
  SELECT 'airlines', 'id_unique', id FROM airlines WHERE id IN (SELECT id FROM airlines GROUP BY id HAVING count(*) > 1)
  UNION ALL SELECT 'tariffs', 'id_unique', id FROM tariffs WHERE id IN (SELECT id FROM tariffs GROUP BY id HAVING count(*) > 1)
  UNION ALL SELECT 'flights', 'id_unique', id FROM flights WHERE id IN (SELECT id FROM flights GROUP BY id HAVING count(*) > 1)
  UNION ALL SELECT 'passengers', 'id_unique', id FROM passengers WHERE id IN (SELECT id FROM passengers GROUP BY id HAVING count(*) > 1)
  UNION ALL SELECT 'users', 'id_unique', id FROM users WHERE id IN (SELECT id FROM users GROUP BY id HAVING count(*) > 1)
  UNION ALL SELECT 'bookings', 'id_unique', id FROM bookings WHERE id IN (SELECT id FROM bookings GROUP BY id HAVING count(*) > 1)
  UNION ALL SELECT 'seats', 'id_unique', id FROM seats WHERE id IN (SELECT id FROM seats GROUP BY id HAVING count(*) > 1)
  UNION ALL SELECT 'seat_units', 'id_unique', id FROM seat_units WHERE id IN (SELECT id FROM seat_units GROUP BY id HAVING count(*) > 1)
  UNION ALL SELECT 'ticket_sales', 'id_unique', id FROM ticket_sales WHERE id IN (SELECT id FROM ticket_sales GROUP BY id HAVING count(*) > 1)
  UNION ALL SELECT 'refunds', 'id_unique', id FROM refunds WHERE id IN (SELECT id FROM refunds GROUP BY id HAVING count(*) > 1)
  UNION ALL SELECT 'refresh_tokens', 'id_unique', id FROM refresh_tokens WHERE id IN (SELECT id FROM refresh_tokens GROUP BY id HAVING count(*) > 1)
  UNION ALL SELECT 'airlines', 'code_unique', id FROM airlines WHERE code IN (SELECT code FROM airlines GROUP BY code HAVING count(*) > 1)
  UNION ALL SELECT 'flights', 'flight_number_unique', id FROM flights WHERE flight_number IN (SELECT flight_number FROM flights GROUP BY flight_number HAVING count(*) > 1)
  UNION ALL SELECT 'passengers', 'passport_unique', id FROM passengers WHERE passport IN (SELECT passport FROM passengers GROUP BY passport HAVING count(*) > 1)
  UNION ALL SELECT 'users', 'email_unique', id FROM users WHERE email IN (SELECT email FROM users GROUP BY email HAVING count(*) > 1)
  UNION ALL SELECT 'users', 'passenger_id_unique', id FROM users WHERE passenger_id IN (SELECT passenger_id FROM users WHERE passenger_id IS NOT NULL GROUP BY passenger_id HAVING count(*) > 1)
  UNION ALL SELECT 'seats', 'flight_id_unique', id FROM seats WHERE flight_id IN (SELECT flight_id FROM seats GROUP BY flight_id HAVING count(*) > 1)
  UNION ALL SELECT 'seat_units', 'booking_id_unique', id FROM seat_units WHERE booking_id IN (SELECT booking_id FROM seat_units WHERE booking_id IS NOT NULL GROUP BY booking_id HAVING count(*) > 1)
  UNION ALL SELECT 'ticket_sales', 'booking_id_unique', id FROM ticket_sales WHERE booking_id IN (SELECT booking_id FROM ticket_sales GROUP BY booking_id HAVING count(*) > 1)
  UNION ALL SELECT 'refresh_tokens', 'token_hash_unique', id FROM refresh_tokens WHERE token_hash IN (SELECT token_hash FROM refresh_tokens GROUP BY token_hash HAVING count(*) > 1)
  UNION ALL SELECT 'seat_units', 'flight_seat_unique', u.id FROM seat_units u JOIN (SELECT flight_id, seat_no FROM seat_units WHERE flight_id IS NOT NULL AND seat_no IS NOT NULL GROUP BY flight_id, seat_no HAVING count(*) > 1) d ON d.flight_id = u.flight_id AND d.seat_no = u.seat_no
  UNION ALL SELECT 'airlines', 'name_not_null', id FROM airlines WHERE name IS NULL
  UNION ALL SELECT 'airlines', 'code_not_null', id FROM airlines WHERE code IS NULL
  UNION ALL SELECT 'tariffs', 'name_not_null', id FROM tariffs WHERE name IS NULL
  UNION ALL SELECT 'tariffs', 'price_not_null', id FROM tariffs WHERE price IS NULL
  UNION ALL SELECT 'flights', 'flight_number_not_null', id FROM flights WHERE flight_number IS NULL
  UNION ALL SELECT 'flights', 'airline_id_not_null', id FROM flights WHERE airline_id IS NULL
  UNION ALL SELECT 'flights', 'tariff_id_not_null', id FROM flights WHERE tariff_id IS NULL
  UNION ALL SELECT 'flights', 'origin_not_null', id FROM flights WHERE origin IS NULL
  UNION ALL SELECT 'flights', 'destination_not_null', id FROM flights WHERE destination IS NULL
  UNION ALL SELECT 'flights', 'is_completed_not_null', id FROM flights WHERE is_completed IS NULL
  UNION ALL SELECT 'passengers', 'full_name_not_null', id FROM passengers WHERE full_name IS NULL
  UNION ALL SELECT 'passengers', 'passport_not_null', id FROM passengers WHERE passport IS NULL
  UNION ALL SELECT 'passengers', 'last_name_not_null', id FROM passengers WHERE last_name IS NULL
  UNION ALL SELECT 'passengers', 'contact_number_not_null', id FROM passengers WHERE contact_number IS NULL
  UNION ALL SELECT 'users', 'email_not_null', id FROM users WHERE email IS NULL
  UNION ALL SELECT 'users', 'role_not_null', id FROM users WHERE role IS NULL
  UNION ALL SELECT 'users', 'created_at_not_null', id FROM users WHERE created_at IS NULL
  UNION ALL SELECT 'bookings', 'passenger_id_not_null', id FROM bookings WHERE passenger_id IS NULL
  UNION ALL SELECT 'bookings', 'flight_id_not_null', id FROM bookings WHERE flight_id IS NULL
  UNION ALL SELECT 'bookings', 'created_at_not_null', id FROM bookings WHERE created_at IS NULL
  UNION ALL SELECT 'seats', 'flight_id_not_null', id FROM seats WHERE flight_id IS NULL
  UNION ALL SELECT 'seats', 'total_seats_not_null', id FROM seats WHERE total_seats IS NULL
  UNION ALL SELECT 'seats', 'available_seats_not_null', id FROM seats WHERE available_seats IS NULL
  UNION ALL SELECT 'seat_units', 'flight_id_not_null', id FROM seat_units WHERE flight_id IS NULL
  UNION ALL SELECT 'seat_units', 'seat_no_not_null', id FROM seat_units WHERE seat_no IS NULL
  UNION ALL SELECT 'seat_units', 'status_not_null', id FROM seat_units WHERE status IS NULL
  UNION ALL SELECT 'seat_units', 'created_at_not_null', id FROM seat_units WHERE created_at IS NULL
  UNION ALL SELECT 'ticket_sales', 'booking_id_not_null', id FROM ticket_sales WHERE booking_id IS NULL
  UNION ALL SELECT 'ticket_sales', 'amount_not_null', id FROM ticket_sales WHERE amount IS NULL
  UNION ALL SELECT 'ticket_sales', 'created_at_not_null', id FROM ticket_sales WHERE created_at IS NULL
  UNION ALL SELECT 'refunds', 'sale_id_not_null', id FROM refunds WHERE sale_id IS NULL
  UNION ALL SELECT 'refunds', 'amount_not_null', id FROM refunds WHERE amount IS NULL
  UNION ALL SELECT 'refunds', 'created_at_not_null', id FROM refunds WHERE created_at IS NULL
  UNION ALL SELECT 'refresh_tokens', 'user_id_not_null', id FROM refresh_tokens WHERE user_id IS NULL
  UNION ALL SELECT 'refresh_tokens', 'token_hash_not_null', id FROM refresh_tokens WHERE token_hash IS NULL
  UNION ALL SELECT 'refresh_tokens', 'expires_at_not_null', id FROM refresh_tokens WHERE expires_at IS NULL
  UNION ALL SELECT 'refresh_tokens', 'created_at_not_null', id FROM refresh_tokens WHERE created_at IS NULL
  UNION ALL SELECT t.name, 'id_not_null', NULL FROM (
      SELECT 'airlines' AS name, count(*) - count(id) AS n FROM airlines UNION ALL
      SELECT 'tariffs', count(*) - count(id) FROM tariffs UNION ALL
      SELECT 'flights', count(*) - count(id) FROM flights UNION ALL
      SELECT 'passengers', count(*) - count(id) FROM passengers UNION ALL
      SELECT 'users', count(*) - count(id) FROM users UNION ALL
      SELECT 'bookings', count(*) - count(id) FROM bookings UNION ALL
      SELECT 'seats', count(*) - count(id) FROM seats UNION ALL
      SELECT 'seat_units', count(*) - count(id) FROM seat_units UNION ALL
      SELECT 'ticket_sales', count(*) - count(id) FROM ticket_sales UNION ALL
      SELECT 'refunds', count(*) - count(id) FROM refunds UNION ALL
      SELECT 'refresh_tokens', count(*) - count(id) FROM refresh_tokens) t WHERE t.n > 0
  UNION ALL SELECT 'tariffs', 'price_nonnegative', id FROM tariffs WHERE price < 0
  UNION ALL SELECT 'ticket_sales', 'amount_nonnegative', id FROM ticket_sales WHERE amount < 0
  UNION ALL SELECT 'refunds', 'amount_nonnegative', id FROM refunds WHERE amount < 0
  UNION ALL SELECT 'seats', 'total_nonnegative', id FROM seats WHERE total_seats < 0
  UNION ALL SELECT 'seats', 'available_in_range', id FROM seats WHERE available_seats < 0 OR available_seats > total_seats
  UNION ALL SELECT 'flights', 'airline_id_fk', id FROM flights WHERE airline_id IS NOT NULL AND airline_id NOT IN (SELECT id FROM airlines WHERE id IS NOT NULL)
  UNION ALL SELECT 'flights', 'tariff_id_fk', id FROM flights WHERE tariff_id IS NOT NULL AND tariff_id NOT IN (SELECT id FROM tariffs WHERE id IS NOT NULL)
  UNION ALL SELECT 'bookings', 'passenger_id_fk', id FROM bookings WHERE passenger_id IS NOT NULL AND passenger_id NOT IN (SELECT id FROM passengers WHERE id IS NOT NULL)
  UNION ALL SELECT 'bookings', 'flight_id_fk', id FROM bookings WHERE flight_id IS NOT NULL AND flight_id NOT IN (SELECT id FROM flights WHERE id IS NOT NULL)
  UNION ALL SELECT 'seats', 'flight_id_fk', id FROM seats WHERE flight_id IS NOT NULL AND flight_id NOT IN (SELECT id FROM flights WHERE id IS NOT NULL)
  UNION ALL SELECT 'seat_units', 'flight_id_fk', id FROM seat_units WHERE flight_id IS NOT NULL AND flight_id NOT IN (SELECT id FROM flights WHERE id IS NOT NULL)
  UNION ALL SELECT 'seat_units', 'booking_id_fk', id FROM seat_units WHERE booking_id IS NOT NULL AND booking_id NOT IN (SELECT id FROM bookings WHERE id IS NOT NULL)
  UNION ALL SELECT 'ticket_sales', 'booking_id_fk', id FROM ticket_sales WHERE booking_id IS NOT NULL AND booking_id NOT IN (SELECT id FROM bookings WHERE id IS NOT NULL)
  UNION ALL SELECT 'refunds', 'sale_id_fk', id FROM refunds WHERE sale_id IS NOT NULL AND sale_id NOT IN (SELECT id FROM ticket_sales WHERE id IS NOT NULL)
  UNION ALL SELECT 'users', 'passenger_id_fk', id FROM users WHERE passenger_id IS NOT NULL AND passenger_id NOT IN (SELECT id FROM passengers WHERE id IS NOT NULL)
  UNION ALL SELECT 'refresh_tokens', 'user_id_fk', id FROM refresh_tokens WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
)
SELECT DISTINCT table_name, constraint_name, CAST(id AS BIGINT) AS id FROM v
"""
