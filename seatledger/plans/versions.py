"""Change feeds: what a batch changed, for copies of the tables that are kept elsewhere."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatledger.operators.changes import changed_columns, changes_between, fingerprint, with_changes
from seatledger.tables import Tables

TICKET_TABLES = ["bookings", "refunds", "seat_units", "seats", "ticket_sales"]


def diff_versions(spark: SparkSession, older: Tables, newer: Tables, folder: str,
                  names: list[str] | None = None) -> DataFrame:
    """Write the change feed of each table to ``folder`` and count what is in it.

    The feed ``<folder>/<table>`` has ``id, kind, before, after`` for every row inserted, deleted or
    updated.  Returns per table ``table_name, inserted, deleted, updated, unchanged, changed_columns``.
    Raises ``ValueError`` if a feed as written doesn't turn the older version into the newer.
    """
    counted = []
    for name in TICKET_TABLES if names is None else names:
        before, after = older.get(name), newer.get(name)
        changes_between(before, after.select(*before.columns)).write.parquet(f"{folder}/{name}")
        feed = spark.read.parquet(f"{folder}/{name}")
        rows, _ = wanted = fingerprint(after.select(*before.columns))
        if fingerprint(with_changes(before, feed)) != wanted:
            raise ValueError(f"the change feed of {name} does not give its newer version")
        counted.append(changed_columns(feed).select(
            F.lit(name).alias("table_name"), "inserted", "deleted", "updated",
            (F.lit(rows).cast("long") - F.col("inserted") - F.col("updated")).alias("unchanged"), "changed_columns"))
    return reduce(DataFrame.unionByName, counted)
