"""What changed between two versions of a table, and how to bring a copy up to date with it.

Rows match by ``id``, which every ticketing table keeps unique.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def changes_between(older: DataFrame, newer: DataFrame) -> DataFrame:
    """``id, kind, before, after`` for every row that differs; kind is inserted, deleted or updated.

    ``before`` and ``after`` are whole rows.  Two nulls are equal, and text compares exactly.
    """
    row = F.struct(*older.columns)
    sides = older.select("id", row.alias("before")).join(newer.select("id", row.alias("after")), "id", "full")
    kind = F.when(F.col("before").isNull(), "inserted").when(F.col("after").isNull(), "deleted").otherwise("updated")
    return sides.filter(~F.col("before").eqNullSafe(F.col("after"))).select("id", kind.alias("kind"), "before", "after")


def changed_columns(changes: DataFrame) -> DataFrame:
    """One row: how many rows were inserted, deleted and updated, and the columns that differ in updated rows."""
    columns = sorted(changes.schema["before"].dataType.names)
    differs = [F.max((F.col("kind") == "updated") & ~F.col(f"before.{c}").eqNullSafe(F.col(f"after.{c}"))) for c in columns]
    return changes.agg(
        *[F.count_if(F.col("kind") == kind).alias(kind) for kind in ("inserted", "deleted", "updated")],
        F.array_compact(F.array(*[F.when(d, F.lit(c)) for c, d in zip(columns, differs)])).alias("changed_columns"))


def with_rows(table: DataFrame, rows: DataFrame) -> DataFrame:
    """``table`` with ``rows`` in place of its rows of the same ids; rows marked ``gone`` only leave."""
    return table.join(rows.select("id"), "id", "left_anti").select(*table.columns).unionByName(
        rows.filter(~F.col("gone")).select(*table.columns))


def with_changes(older: DataFrame, changes: DataFrame) -> DataFrame:
    """The newer version of a table, from the older one and the changes between them."""
    after = [F.col(f"after.{c}").alias(c) for c in older.columns if c != "id"]
    return with_rows(older, changes.select("id", *after, (F.col("kind") == "deleted").alias("gone")))


def fingerprint(table: DataFrame) -> tuple[int, int | None]:
    """The number of rows and a sum over their hashes: equal for equal tables in any order."""
    return tuple(table.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*table.columns).cast("decimal(38,0)"))).first())
