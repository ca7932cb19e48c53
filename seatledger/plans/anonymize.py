"""Copy all tables for analysts, with personal values replaced.

A value's replacement is a hash of the value and a secret that is drawn for each copy
and never stored.  So equal values stay equal and keys stay unique, yet nobody can
compute a replacement from a guessed value.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatledger.schema import SCHEMAS
from seatledger.sources import commands as C
from seatledger.sources.parquet import table_path
from seatledger.tables import Tables

PERSONAL = {
    "passengers": ["full_name", "last_name", "passport", "contact_number"],
    "users": ["email"],
    "oauth_accounts": ["provider_user_id"],
}
COPIED = ["airlines", "tariffs", "flights", "passengers", "users", "oauth_accounts", "bookings", "seats",
          "seat_units", "ticket_sales", "refunds", "refresh_tokens", "api_requests"]
#: Fields of request bodies, and the column whose replacements they take.
BODY_FIELDS = {c: c for columns in PERSONAL.values() for c in columns} | {
    "lastname": "last_name", "refresh_token": "refresh_token"}
NAMED_AFTER_A_PERSON = [C.REGISTER, C.PROFILE_UPDATE]
#: Hexadecimal digits of a replacement: 128 bits, and short enough for every personal column.
DIGITS = 32


def replaced(value: Column, column: Column, secret: str) -> Column:
    """The invented value; null, '' and 'N/A' say nothing about a person and stay."""
    invented = F.substring(F.sha2(F.concat_ws("\n", F.lit(secret), column, value), 256), 1, DIGITS)
    return F.when(value.isNull() | value.isin("", "N/A"), value).otherwise(invented)


def anonymous_body(route: Column, body: Column, secret: str) -> Column:
    """The request body with personal fields replaced.

    Bodies without such fields keep their text; those that aren't JSON objects become
    null, since nobody can tell what they hold.
    """
    fields = F.expr("try_variant_get(try_parse_json(body), '$', 'map<string,variant>')")
    columns = F.create_map(*[F.lit(x) for pair in BODY_FIELDS.items() for x in pair])
    source = lambda field: F.when((field == "name") & route.isin(NAMED_AFTER_A_PERSON), F.lit("full_name")).otherwise(
        F.try_element_at(columns, field))
    rewritten = F.to_json(F.transform_values(fields, lambda field, value: F.when(
        source(field).isNotNull() & ~F.is_variant_null(value),
        replaced(value.cast("string"), source(field), secret).cast("variant")).otherwise(value)))
    personal = F.exists(F.map_keys(fields), lambda field: source(field).isNotNull())
    return F.when(body == "", body).when(personal, rewritten).when(fields.isNotNull(), body)


def anonymize_extract(spark: SparkSession, t: Tables, folder: str) -> DataFrame:
    """Write the copy to the new ``folder``; return what each personal column of it holds.

    Columns: ``table_name, column_name, filled, distinct_values``.
    """
    secret = secrets.token_hex(32)
    counts = None
    for name in COPIED:
        rows = t.get(name)
        if name == "api_requests":
            rows = rows.withColumn("body", anonymous_body(F.col("route"), F.col("body"), secret))
        columns = PERSONAL.get(name, [])
        rows = rows.withColumns({c: replaced(F.col(c), F.lit(c), secret) for c in columns})
        rows.write.mode("errorifexists").parquet(table_path(folder, name))
        if columns:
            copy = spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
            values = copy.select(F.inline(F.array(*[
                F.struct(F.lit(c).alias("column_name"), F.nullif(F.col(c), F.lit("")).alias("value")) for c in columns])))
            part = values.groupBy("column_name").agg(
                F.count("value").alias("filled"), F.count_distinct("value").alias("distinct_values"))
            part = part.select(F.lit(name).alias("table_name"), "*")
            counts = part if counts is None else counts.unionByName(part)
    return counts
