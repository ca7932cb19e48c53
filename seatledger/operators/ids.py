"""New row ids for batches of commands.

A new id is ``high_water + seq - first_seq + 1``: unique, strictly rising
with arrival order and above every existing id, and independent of how the
data is partitioned (``monotonically_increasing_id`` is not).  Gaps are
allowed.  The two numbers it needs come from one-row aggregates that are
attached with a broadcast one-row cross join, so no global window is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def high_water(existing: DataFrame, column: str = "id", floor: int | None = None) -> DataFrame:
    """One row, ``_ids_hw``: the largest existing id (0 for an empty table), or ``floor`` if higher."""
    hw = F.coalesce(F.max(column), F.lit(0)).cast("long")
    if floor is not None:
        hw = F.greatest(hw, F.lit(int(floor)).cast("long"))
    return existing.agg(hw.alias("_ids_hw"))


def assign_ids(cmds: DataFrame, existing: DataFrame, out: str = "new_id", column: str = "id",
               floor: int | None = None, order: str = "seq") -> DataFrame:
    """Add ``out`` to every command: a new id above all ids of ``existing``, rising with ``order``."""
    stats = high_water(existing, column, floor).crossJoin(
        cmds.agg(F.coalesce(F.min(order), F.lit(0)).cast("long").alias("_ids_first")))
    return (
        cmds.crossJoin(F.broadcast(stats))
        .withColumn(out, (F.col("_ids_hw") + F.col(order) - F.col("_ids_first") + 1).cast("long"))
        .drop("_ids_hw", "_ids_first")
    )


def offset_ids(df: DataFrame, existing: DataFrame, rank: Column, span: Column, key: Column,
               out: str = "new_id", column: str = "id") -> DataFrame:
    """Ids ``high_water + (rank - 1) * span + key`` for rows numbered ``rank`` within ``key``.

    With ``span`` above every ``key`` the ids are unique, rise with ``rank``
    within a key and exceed every existing id.  Used for seat units, whose
    ids must rise with the seat number of their flight.
    """
    hw = high_water(existing, column)
    return (
        df.crossJoin(F.broadcast(hw))
        .withColumn(out, (F.col("_ids_hw") + (rank - 1) * span + key).cast("long"))
        .drop("_ids_hw")
    )
