"""Structured Streaming versions of the notification feed and the ticket lifecycle.

Both read their inputs with ``readStream`` from a folder of Parquet files and
write with exactly-once sinks: the notification feed through the file sink
and its checkpoint, the ticket log through ``foreachBatch`` into state and
outcome folders named after the micro-batch id, so a batch replayed after a
restart rewrites the same folders instead of applying twice.  A micro-batch
writes only the rows that it changed.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seatledger.operators.changes import with_rows
from seatledger.plans import ticket_log
from seatledger.plans.views import derive_notifications
from seatledger.schema import SCHEMAS
from seatledger.sources import commands as C
from seatledger.sources.parquet import table_path
from seatledger.tables import Tables, load_tables


def table_stream(spark: SparkSession, path: str, table: str, max_files: int | None = None) -> DataFrame:
    """The Parquet files of ``table`` under ``path`` as a stream with the declared schema.

    A table is a file, several files (``<table>.parquet.1`` and so on) or a folder of them.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(table_path(path, table) + "*")


# ---------------------------------------------------------------- notifications

def notification_stream(t: Tables, sales: DataFrame, refunds: DataFrame) -> DataFrame:
    """A message for every sale and refund as it arrives.

    Both inputs are streams.  A refund finds its booking through its sale, and
    either may arrive first, so the join keeps both in its state: two ids and a
    time for each row.  Bookings are a fixed table joined to each micro-batch;
    sales or refunds whose booking is missing produce nothing.
    """
    return derive_notifications(t, sales=sales, refunds=refunds, sale_lookup=sales)


def run_notification_feed(spark: SparkSession, source: str, sink: str, checkpoint: str,
                          available_now: bool = True) -> None:
    """Run the feed over the sales and refunds under ``source`` into the Parquet folder ``sink``."""
    t = load_tables(spark, source)
    feed = notification_stream(t, table_stream(spark, source, "ticket_sales"),
                               table_stream(spark, source, "refunds"))
    writer = feed.writeStream.format("parquet").option("path", sink) \
        .option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    writer.start().awaitTermination()


# ---------------------------------------------------------------- ticket log

STATE_TABLES = ["bookings", "seat_units", "seats", "ticket_sales", "refunds", "passengers", "users"]


NUMBERS = ["booking_no", "sale_no", "refund_no"]

NEWEST = 2**63 - 1


# After this many micro-batches the whole tables are written once, so that few changes are read with them.
SNAPSHOT_EVERY = 50


def _completed_before(spark: SparkSession, state: str, batch_id: int) -> tuple[bool, int | None, dict[str, int]]:
    """Whether a micro-batch is complete, the newest one that left whole tables, and the highest ids given so far."""
    try:
        done = spark.read.parquet(f"{state}/_versions")
    except AnalysisException:
        return False, None, {}
    row = done.filter(F.col("version") < batch_id).agg(
        F.count(F.lit(1)).alias("n"), F.max(F.when(F.col("whole"), F.col("version"))).alias("snapshot"),
        *[F.coalesce(F.max(n), F.lit(0)).alias(n) for n in NUMBERS]).first()
    return row["n"] > 0, row["snapshot"], {n: row[n] for n in NUMBERS}


def _current_table(spark: SparkSession, state: str, name: str, base: DataFrame, after: int, before: int) -> DataFrame:
    """``base`` with the last state of every row that the micro-batches between ``after`` and ``before`` wrote."""
    schema = T.StructType([*SCHEMAS[name].fields, T.StructField("gone", T.BooleanType()), T.StructField("batch", T.LongType())])
    written = spark.read.schema(schema).parquet(f"{state}/changes/{name}").filter(
        (F.col("batch") > after) & (F.col("batch") < before))
    last = written.groupBy("id").agg(F.max_by(F.struct(*base.columns, "gone"), "batch").alias("row")).select("row.*")
    return with_rows(base, last)


def ticket_state(spark: SparkSession, state: str, opening: str, batch_id: int = NEWEST) -> Tables:
    """The tables as the micro-batches before ``batch_id`` (by default all) left them."""
    base = load_tables(spark, opening)
    any_done, snapshot, _ = _completed_before(spark, state, batch_id)
    if snapshot is not None:
        whole = f"{state}/whole/v={snapshot}"
        base = base.with_tables(**{
            name: spark.read.schema(SCHEMAS[name]).parquet(table_path(whole, name)) for name in STATE_TABLES})
    if not any_done or snapshot == batch_id - 1:
        return base
    return base.with_tables(**{
        name: _current_table(spark, state, name, base.get(name), -1 if snapshot is None else snapshot, batch_id)
        for name in STATE_TABLES})


def _not_applied(spark: SparkSession, outcomes: str, batch: DataFrame, batch_id: int) -> DataFrame:
    """The requests of ``batch`` that no earlier micro-batch applied.

    Earlier outcomes are read between the lowest and highest seq of the batch only, which skips most files.
    """
    try:
        applied = spark.read.parquet(outcomes)
    except AnalysisException:
        return batch
    low, high = batch.agg(F.min("seq"), F.max("seq")).first()
    if low is None:
        return batch
    earlier = applied.filter((F.col("batch") < batch_id) & F.col("seq").between(low, high)).select("seq")
    return batch.join(earlier, "seq", "left_anti").select(*batch.columns)


def ticket_log_batch(spark: SparkSession, opening: str, state: str, outcomes: str, snapshot_every: int = SNAPSHOT_EVERY):
    """The ``foreachBatch`` function that applies one micro-batch of requests.

    Requests already applied in an earlier micro-batch (a seq delivered again)
    are dropped first.  The batch is applied to the state that the earlier ones left; its outcomes and the rows
    it wrote or removed are stored under the batch id,
    and only then is the batch recorded as complete.  A replayed batch id
    overwrites its own folders.  Every ``snapshot_every`` batches the whole tables are stored too.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        _, _, given = _completed_before(spark, state, batch_id)
        t = ticket_state(spark, state, opening, batch_id)
        typed = C.commands(_not_applied(spark, outcomes, batch, batch_id), ticket_log.ROUTES)
        change = ticket_log.apply_ticket_log(t, typed, given=given)
        change.outcomes.write.mode("overwrite").parquet(f"{outcomes}/batch={batch_id}")
        for name in STATE_TABLES:
            change.rows[name].write.mode("overwrite").parquet(f"{state}/changes/{name}/batch={batch_id}")
        whole = (batch_id + 1) % snapshot_every == 0
        if whole:
            for name in STATE_TABLES:
                current = _current_table(spark, state, name, t.get(name), batch_id - 1, batch_id + 1)
                current.write.mode("overwrite").parquet(table_path(f"{state}/whole/v={batch_id}", name))
        taken = typed.agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(k) for k, n in ticket_log.ids_taken(typed).items()])
        last = ticket_log.last_ids(t, given).crossJoin(taken).select(
            F.lit(batch_id).cast("long").alias("version"), F.lit(whole).alias("whole"),
            *[(F.col(f"_last_{n}") + F.col(n)).alias(n) for n in NUMBERS])
        last.write.mode("append").parquet(f"{state}/_versions")
    return apply


def run_ticket_log(spark: SparkSession, source: str, opening: str, state: str, outcomes: str,
                   checkpoint: str, max_files: int | None = None, available_now: bool = True,
                   snapshot_every: int = SNAPSHOT_EVERY) -> None:
    """Run the lifecycle continuously over the request log files under ``source``.

    ``opening`` holds the opening inventory tables; every micro-batch applies
    its requests in ``seq`` order to the state the previous one left, and a
    request arriving in a later micro-batch applies when it arrives.
    """
    stream = table_stream(spark, source, "api_requests", max_files)
    writer = stream.writeStream.foreachBatch(
        ticket_log_batch(spark, opening, state, outcomes, snapshot_every)) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    writer.start().awaitTermination()


def read_outcomes(spark: SparkSession, outcomes: str) -> DataFrame:
    """The outcome of every applied request, one row per seq."""
    return spark.read.parquet(outcomes).drop("batch")
