"""Typed scans, older extracts, JSON documents, persisted batches and the daily load."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from seatledger.plans import exports, lifecycle, quality, views
from seatledger.schema import SCHEMAS
from seatledger.sources.evolve import evolve_schema
from seatledger.sources.parquet import SchemaMismatch, read_table
from seatledger.tables import load_tables
from tests.conftest import data_dir
from tests.oracle import spark_rows


def test_scan_rejects_other_types(spark):
    folder = tempfile.mkdtemp(prefix="scan-test-")
    pq.write_table(pa.table({"id": pa.array([1], pa.int64()), "passenger_id": pa.array([1], pa.int32()),
                             "flight_id": pa.array([1], pa.int64()),
                             "created_at": pa.array([dt.datetime(2026, 1, 1)], pa.timestamp("us", "UTC"))}),
                   os.path.join(folder, "bookings.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, folder, "bookings")


def test_older_extracts_get_defaults(spark):
    users = spark.createDataFrame([(1, "a@x", dt.datetime(2026, 1, 1))], "id long, email string, created_at timestamp")
    got = evolve_schema(users, "users").collect()[0]
    assert got["role"] == "agent" and got["passenger_id"] is None
    passengers = spark.createDataFrame([(1, "Ann", "P1")], "id long, full_name string, passport string")
    got = evolve_schema(passengers, "passengers").collect()[0]
    assert got["last_name"] == "" and got["contact_number"] == ""
    flights = spark.createDataFrame([(1, "F1", 1, 1)], "id long, flight_number string, airline_id long, tariff_id long")
    got = evolve_schema(flights, "flights")
    assert got.schema.simpleString() == SCHEMAS["flights"].simpleString()
    row = got.collect()[0]
    assert row["origin"] == "" and row["is_completed"] is False and row["departure_time"] is None


def test_json_documents(spark, tables):
    docs = {r["id"]: r["document"] for r in exports.export_json(tables).collect()}
    catalog = {r["id"]: r for r in views.flight_catalog(tables).collect()}
    assert set(docs) == set(catalog)
    for fid, text in docs.items():
        doc, row = json.loads(text), catalog[fid]
        assert set(doc) == {"id", "flight_number", "origin", "destination", "departure_time",
                            "arrival_time", "is_completed", "completed_at", "airline", "tariff", "seats"}
        assert doc["tariff"]["price"] == f"{row['price']:.2f}"
        assert doc["seats"] == {"total": row["total_seats"], "available": row["available_seats"]}
        assert doc["airline"] == {"id": row["airline_id"], "code": row["airline_code"]}
        if row["departure_time"] is None:
            assert doc["departure_time"] is None
        else:
            parsed = dt.datetime.fromisoformat(doc["departure_time"].replace("Z", "+00:00"))
            assert parsed.replace(tzinfo=None) == row["departure_time"]
        assert "\\u" not in text


def test_written_batch_reads_back(spark, tables):
    change = lifecycle.apply_refunds(tables)
    folder = os.path.join(tempfile.mkdtemp(prefix="write-test-"), "batch")
    counts = {r["table_name"]: r["row_count"] for r in exports.write_tables(spark, change, folder).collect()}
    for name in change.changed:
        back = spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
        assert back.schema.simpleString() == SCHEMAS[name].simpleString()
        assert counts[name] == change.tables.get(name).count()
        assert sorted(spark_rows(back)) == sorted(spark_rows(change.tables.get(name)))
    assert spark.read.parquet(os.path.join(folder, "outcomes.parquet")).count() == change.outcomes.count()


def test_daily_load(spark):
    source = data_dir("odd")
    target = os.path.join(tempfile.mkdtemp(prefix="load-test-"), "load")
    report = {r["table_name"]: r for r in quality.load_tables(spark, source, target).collect()}
    t = load_tables(spark, source)
    for name, r in report.items():
        assert r["rows_written"] == r["rows_read"] - r["duplicates"] - r["quarantined"]
        clean = spark.read.parquet(os.path.join(target, "clean", f"{name}.parquet"))
        assert clean.count() == r["rows_written"]
        assert r["rows_read"] == t.get(name).count()
    log = t.api_requests
    assert report["api_requests"]["duplicates"] == log.count() - log.select("seq").distinct().count()
    flights_bad = quality.validate_rows(t, "flights").filter(F.col("reason").isNotNull()).count()
    assert report["flights"]["quarantined"] == flights_bad
