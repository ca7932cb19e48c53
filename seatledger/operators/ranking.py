"""Exact per-key running counts and row numbers that do not put a hot key into one task.

``row_number().over(Window.partitionBy(key).orderBy(x))`` sends every row of a
key to a single task.  When one flight or one sale holds a large share of the
rows, that task becomes the whole job.  :func:`running_count` computes the same
numbers in two levels:

1. rows are cut into ``(key, bucket)`` groups, ``bucket = floor(x / width)``,
   and counted inside their bucket (a group never exceeds ``width`` rows when
   ``x`` is unique within a key, as seq numbers and row ids are);
2. a small table of per-bucket totals gives each bucket the count of the
   earlier buckets of its key.

The sum of the two is the running count.  Only the totals table (one row per
non-empty bucket) is windowed per key, so a key holding a third of all rows
costs one task ``rows / width`` tiny rows, not the rows themselves.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_WIDTH = 1 << 20
BUCKET = "_rc_bucket"


def in_buckets(df: DataFrame, keys: Sequence[str], order: str, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Rows dealt by ``keys`` and the new column ``BUCKET``, which cuts ``order`` into stretches of ``width``."""
    return df.withColumn(BUCKET, F.floor(F.col(order) / F.lit(width)).cast("long")).repartition(*keys, BUCKET)


def running_totals(df: DataFrame, keys: Sequence[str], order: str, values: Mapping[str, Column],
                   inclusive: bool = True, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Add for each name in ``values`` the sum of its column over rows of equal ``keys`` at or before this one.

    Rows are ordered by ``order``, which must be a non-null integer unique
    within a key; ``keys`` must be non-null and the values integers.  Without keys, all rows count together.
    With ``inclusive=False`` the row itself is left out.
    """
    return totals_across(totals_inside(df, keys, order, values, width), keys, list(values), inclusive)


def totals_inside(df: DataFrame, keys: Sequence[str], order: str, values: Mapping[str, Column],
                  width: int = DEFAULT_WIDTH) -> DataFrame:
    """The first level of :func:`running_totals`: totals within each bucket.  Rows already :func:`in_buckets` stay there.

    A job that reads the result more than once can store it before it calls :func:`totals_across`.
    """
    # Rows are dealt by key and bucket, since Spark would leave them dealt by key alone where they are already.
    dealt = df if BUCKET in df.columns else in_buckets(df, keys, order, width)
    staged = dealt.withColumns({f"_rc_hit_{n}": F.coalesce(v, F.lit(0)).cast("long") for n, v in values.items()})
    inside = Window.partitionBy(*keys, BUCKET).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return staged.withColumns({f"_rc_local_{n}": F.sum(f"_rc_hit_{n}").over(inside) for n in values})


def totals_across(local: DataFrame, keys: Sequence[str], names: Sequence[str], inclusive: bool = True) -> DataFrame:
    """The second level: adds what the earlier buckets of a key hold to the totals within each bucket."""
    totals = local.groupBy(*keys, BUCKET).agg(*[F.sum(f"_rc_hit_{n}").alias(f"_rc_total_{n}") for n in names])
    earlier = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, BUCKET, *[
        F.coalesce(F.sum(f"_rc_total_{n}").over(earlier), F.lit(0)).alias(f"_rc_offset_{n}") for n in names])
    counted = {n: F.col(f"_rc_offset_{n}") + F.col(f"_rc_local_{n}") - (F.lit(0) if inclusive else F.col(f"_rc_hit_{n}"))
               for n in names}
    own = [c for c in local.columns if c not in names and not c.startswith("_rc_")]
    return local.join(offsets, on=[*keys, BUCKET], how="inner").withColumns(
        {n: c.cast("long") for n, c in counted.items()}).select(*own, *names)


def running_total(df: DataFrame, keys: Sequence[str], order: str, out: str, value: Column,
                  inclusive: bool = True, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Add ``out``: the running total of a single column."""
    return running_totals(df, keys, order, {out: value}, inclusive, width)


def running_count(df: DataFrame, keys: Sequence[str], order: str, out: str,
                  flag: Column | None = None, inclusive: bool = True,
                  width: int = DEFAULT_WIDTH) -> DataFrame:
    """Add ``out``: among rows of equal ``keys``, how many flagged rows come at or before this one.

    ``flag`` defaults to every row, which makes ``out`` the 1-based row number.
    """
    value = F.lit(1) if flag is None else F.when(flag, 1).otherwise(0)
    return running_total(df, keys, order, out, value, inclusive, width)


def rank_within(df: DataFrame, keys: Sequence[str], order: str, rank_col: str = "rank",
                width: int = DEFAULT_WIDTH) -> DataFrame:
    """Add ``rank_col``: 1-based position of each row among rows of equal ``keys`` by ``order``."""
    return running_count(df, keys, order, rank_col, width=width)


def running_max_before(df: DataFrame, order: str, value: str, out: str,
                       width: int = DEFAULT_WIDTH) -> DataFrame:
    """Add ``out``: the largest ``value`` over all rows with a smaller ``order`` (null for the first).

    The running maximum over the whole table is taken in two levels: inside
    ``order`` buckets of ``width`` rows, and across buckets over a summary
    with one row per bucket, which is the only part seen by a single task.
    """
    bucket = "_rm_bucket"
    staged = df.withColumn(bucket, F.floor(F.col(order) / F.lit(width)).cast("long"))
    inside = Window.partitionBy(bucket).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    staged = staged.withColumn("_rm_inside", F.max(value).over(inside))
    summary = staged.groupBy(bucket).agg(F.max(value).alias("_rm_bucket_max"))
    earlier = Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(bucket, F.max("_rm_bucket_max").over(earlier).alias("_rm_before"))
    return (
        staged.join(summary, bucket, "left")
        .withColumn(out, F.greatest("_rm_inside", "_rm_before"))
        .drop(bucket, "_rm_inside", "_rm_before")
    )
