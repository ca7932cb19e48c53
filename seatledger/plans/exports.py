"""JSON documents, report snapshots, free-form reports and persisting changed tables."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatledger.functions.timerange import parse_bound, rfc3339, utc_wall_clock
from seatledger.operators.ids import assign_ids, high_water
from seatledger.plans import reports as R
from seatledger.plans.lifecycle import _first_reason
from seatledger.plans.views import flight_catalog
from seatledger.schema import SCHEMAS
from seatledger.session import scratch_folder
from seatledger.sources import commands as C
from seatledger.sources.parquet import table_path
from seatledger.tables import Change, Tables

_JSON_OPTIONS = {"ignoreNullFields": "false"}


def rfc3339_text(ts: Column) -> Column:
    """UTC text of a timestamp: seconds, then a fraction only when there is one, then 'Z'."""
    micros = F.unix_micros(ts) % F.lit(1_000_000)
    fraction = F.regexp_replace(F.lpad(micros.cast("string"), 6, "0"), "0+$", "")
    return F.when(ts.isNull(), F.lit(None).cast("string")).otherwise(F.concat(
        F.date_format(utc_wall_clock(ts), "yyyy-MM-dd'T'HH:mm:ss"),
        F.when(micros == 0, F.lit("")).otherwise(F.concat(F.lit("."), fraction)),
        F.lit("Z")))


def money_text(amount: Column) -> Column:
    """Money as text with exactly two decimals ('0.00' for zero)."""
    return amount.cast("decimal(22,2)").cast("string")


def stored_reports(t: Tables) -> DataFrame:
    if t.has("reports"):
        return t.get("reports")
    return t.spark.createDataFrame([], SCHEMAS["reports"])


# ---------------------------------------------------------------- documents

def export_json(t: Tables) -> DataFrame:
    """One nested JSON document per catalogue flight; money as text, nulls kept, Unicode unescaped."""
    cat = flight_catalog(t)
    doc = F.struct(
        F.col("id"), F.col("flight_number"), F.col("origin"), F.col("destination"),
        rfc3339_text(F.col("departure_time")).alias("departure_time"),
        rfc3339_text(F.col("arrival_time")).alias("arrival_time"),
        F.col("is_completed"), rfc3339_text(F.col("completed_at")).alias("completed_at"),
        F.struct(F.col("airline_id").alias("id"), F.col("airline_code").alias("code")).alias("airline"),
        F.struct(F.col("tariff_id").alias("id"), money_text(F.col("price")).alias("price")).alias("tariff"),
        F.struct(F.col("total_seats").alias("total"), F.col("available_seats").alias("available"))
        .alias("seats"),
    )
    return cat.select("id", F.to_json(doc, _JSON_OPTIONS).alias("document"))


def write_json(documents: DataFrame, folder: str) -> None:
    """Write the documents as JSON lines (one document per line) into a new folder."""
    documents.select("document").write.mode("errorifexists").text(folder)


# ---------------------------------------------------------------- report snapshots

_SPECS = {
    "sales-by-airline": (R.sales_by_airline, "airline_code",
                         ["airline_code", "sales_count", "sum_amount"], ["sum_amount"]),
    "flight-occupancy": (R.flight_occupancy, "flight_id",
                         ["flight_id", "flight_number", "airline_code", "total_seats", "available_seats",
                          "held_seats", "sold_seats", "revenue_sum", "sales_count"], ["revenue_sum"]),
}


def snapshot_report(t: Tables, report_type: str, start=None, end=None, *, as_of: dt.datetime,
                    rows_folder: str | None = None) -> Change:
    """Append one ``reports`` row whose JSON payload holds type, range and every report row.

    Money is text with two decimals and counts are numbers.  The report is computed once: its rows are
    written to ``rows_folder`` (a new one by default) with the report's id, and the payload is made from them.
    """
    if report_type not in _SPECS:
        raise ValueError(f"unknown report type {report_type!r}")
    lo, hi = parse_bound(start), parse_bound(end)
    build, order, columns, money = _SPECS[report_type]
    new_id = high_water(stored_reports(t)).select((F.col("_ids_hw") + 1).alias("id"))
    rows_folder = rows_folder or scratch_folder(t.spark, "report-rows")
    build(t, lo, hi).crossJoin(new_id.withColumnRenamed("id", "report_id")).write.mode("errorifexists").parquet(rows_folder)
    rows = t.spark.read.parquet(rows_folder).select(*columns)
    entry = F.struct(*[money_text(F.col(c)).alias(c) if c in money else F.col(c) for c in columns])
    listed = rows.select(F.struct(F.col(order).alias("k"), entry.alias("v")).alias("_e")).agg(
        F.sort_array(F.collect_list("_e")).alias("_all"))
    payload = F.to_json(F.struct(
        F.lit(report_type).alias("type"),
        F.struct(F.lit(rfc3339(lo)).cast("string").alias("from"), F.lit(rfc3339(hi)).cast("string").alias("to")).alias("range"),
        F.coalesce(F.transform("_all", lambda e: e["v"]),
                   F.array().cast("array<" + entry_type(rows, columns, money) + ">")).alias("rows")), _JSON_OPTIONS)
    snap = listed.crossJoin(new_id).select(
        "id", F.lit(report_type).alias("report_type"), F.lit(as_of).cast("timestamp").alias("created_at"),
        payload.alias("payload"))
    return Change(snap.select("report_type", "created_at", "payload"),
                  t.with_tables(reports=stored_reports(t).unionByName(snap)), ("reports",), decisions=rows.orderBy(order))


def entry_type(rows: DataFrame, columns: list[str], money: list[str]) -> str:
    fields = []
    for c in columns:
        kind = "string" if c in money else rows.schema[c].dataType.simpleString()
        fields.append(f"{c}:{kind}")
    return "struct<" + ",".join(fields) + ">"


def generate_report(t: Tables, report_type: str, start=None, end=None, *, as_of: dt.datetime,
                    rows_folder: str | None = None) -> Change:
    """Report job: validate the RFC 3339 bounds, return the rows and append a snapshot.

    A malformed bound raises before anything is appended.  Outcomes are the
    report rows; the snapshot is in ``tables.reports``.
    """
    parse_bound(start), parse_bound(end)
    snap = snapshot_report(t, report_type, start, end, as_of=as_of, rows_folder=rows_folder)
    return Change(snap.decisions, snap.tables, snap.changed, decisions=snap.outcomes)


# ---------------------------------------------------------------- free-form reports

def report_payload() -> Column:
    """The payload of a report request as JSON text; JSON null counts as absent."""
    return F.when(F.col("payload") != "null", F.col("payload"))


def report_type_invalid() -> Column:
    return (F.col("report_type") == "") | (F.char_length("report_type") > 64)


def register_reports(t: Tables, cmds: DataFrame | None = None) -> Change:
    """Admin report requests ``{report_type, payload}``: type non-empty and at most 64 characters."""
    cmds = C.commands(t.api_requests, [C.REPORT_CREATE]) if cmds is None else cmds
    x = cmds.withColumn("payload", report_payload()).withColumn("reason", _first_reason(
        (F.col("malformed"), "malformed"), (report_type_invalid(), "invalid")))
    x = assign_ids(x, stored_reports(t), out="_report_id")
    made = x.filter(F.col("reason").isNull()).select(
        F.col("_report_id").alias("id"), "report_type", F.col("ts").alias("created_at"), "payload")
    outcomes = x.select("seq", F.col("reason").isNull().alias("accepted"), "reason", "report_type",
                        "payload")
    return Change(outcomes, t.with_tables(reports=stored_reports(t).unionByName(made)), ("reports",),
                  decisions=x.filter(F.col("reason").isNull()).select("seq", "ts", "report_type", "payload"))


def recent_reports(t: Tables, include_payload: bool = False, limit: int = 200) -> DataFrame:
    """The ``limit`` newest reports by request order, with payloads only on request."""
    accepted = register_reports(t).decisions
    payload = F.col("payload") if include_payload else F.lit(None).cast("string")
    return accepted.select("seq", "report_type", F.col("ts").alias("created_at"),
                           payload.alias("payload")).orderBy(F.desc("seq")).limit(limit)


# ---------------------------------------------------------------- persisting a batch

def write_tables(spark: SparkSession, change: Change, folder: str,
                 tables: list[str] | None = None) -> DataFrame:
    """Persist a batch into a new folder: outcomes first, then each changed table whole.

    Writing never targets a path being read (``errorifexists``).  Returns
    ``table_name, row_count`` counted from the written files.
    """
    names = list(tables if tables is not None else change.changed)
    change.outcomes.write.mode("errorifexists").parquet(f"{folder}/outcomes.parquet")
    for name in names:
        frame = change.tables.get(name)
        frame.select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS[name].fields]) \
            .write.mode("errorifexists").parquet(table_path(folder, name))
    counts = None
    for name in names:
        part = spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name)).agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
        counts = part if counts is None else counts.unionByName(part)
    return counts


def store_change(spark: SparkSession, change: Change, folder: str) -> DataFrame:
    """Persist a batch with its notifications, numbered, and return the outcomes as written."""
    tables, names = change.tables, list(change.changed)
    if change.notifications is not None:
        tables = tables.with_tables(notifications=change.notifications.withColumn(
            "id", F.monotonically_increasing_id() + 1))
        names.append("notifications")
    write_tables(spark, replace(change, tables=tables), folder, names)
    return spark.read.parquet(f"{folder}/outcomes.parquet")
