"""Streams equal their batch jobs, also across a stop and restart from the checkpoint."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from seatledger.plans import views
from seatledger.sources.parquet import table_path
from seatledger.streaming import feeds
from seatledger.tables import Tables, load_tables
from tests.conftest import data_dir
from tests.oracle import spark_rows


def test_notification_feed_equals_batch_across_restart(spark):
    source = data_dir("sf0.01")
    folder = tempfile.mkdtemp(prefix="feed-test-")
    sink, checkpoint = os.path.join(folder, "feed"), os.path.join(folder, "checkpoint")
    feeds.run_notification_feed(spark, source, sink, checkpoint)
    feeds.run_notification_feed(spark, source, sink, checkpoint)
    got = spark.read.parquet(sink)
    want = views.derive_notifications(load_tables(spark, source))
    assert sorted(spark_rows(got.select(*want.columns))) == sorted(spark_rows(want))


def test_notification_feed_reads_tables_stored_as_folders(spark):
    folder = tempfile.mkdtemp(prefix="feed-test-")
    source, sink = os.path.join(folder, "tables"), os.path.join(folder, "feed")
    stored = load_tables(spark, data_dir("sf0.001"))
    for name in ("ticket_sales", "refunds", "bookings"):
        stored.get(name).repartition(3).write.parquet(table_path(source, name))
    feeds.run_notification_feed(spark, source, sink, os.path.join(folder, "checkpoint"))
    want = views.derive_notifications(stored)
    assert want.count() > 0
    assert sorted(spark_rows(spark.read.parquet(sink).select(*want.columns))) == sorted(spark_rows(want))


def _split(source: str, target: str, bounds: list[tuple[int, int]], name_from: int = 0) -> None:
    table = pq.read_table(os.path.join(source, "api_requests.parquet"))
    for i, (lo, hi) in enumerate(bounds):
        mask = pc.and_(pc.greater_equal(table["seq"], lo), pc.less(table["seq"], hi))
        pq.write_table(table.filter(mask), os.path.join(target, f"api_requests.parquet.{name_from + i}"))


def test_request_stream_reads_a_file_numbered_files_and_a_folder(spark):
    folder = tempfile.mkdtemp(prefix="log-stream-test-")
    log = load_tables(spark, data_dir("sf0.001")).api_requests
    for kind in ("file", "numbered", "folder"):
        source, seen = os.path.join(folder, kind), os.path.join(folder, f"{kind}-seen")
        if kind == "folder":
            log.repartition(3).write.parquet(table_path(source, "api_requests"))
        else:
            os.makedirs(source)
            if kind == "file":
                shutil.copy(table_path(data_dir("sf0.001"), "api_requests"), source)
            else:
                _split(data_dir("sf0.001"), source, [(0, 500), (500, 2**62)])
        feeds.table_stream(spark, source, "api_requests").writeStream.format("parquet").option("path", seen).option(
            "checkpointLocation", os.path.join(folder, f"{kind}-checkpoint")).trigger(availableNow=True).start().awaitTermination()
        assert sorted(map(repr, spark.read.parquet(seen).collect())) == sorted(map(repr, log.collect())), kind


def _named_passengers(t: Tables) -> Tables:
    """The tables with each booking's passport in place of its passenger's id."""
    passports = t.passengers.select(F.col("id").alias("passenger_id"), "passport")
    return t.with_tables(bookings=t.bookings.join(passports, "passenger_id", "left").drop("passenger_id"))
