"""The bundle of table DataFrames every operator works on."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from seatledger.schema import SCHEMAS, STORED_TABLES
from seatledger.sources.parquet import read_table


class Tables:
    """Named table DataFrames, opened on first use.

    A job only scans the tables its plan touches.  Bundles are never changed in
    place: :meth:`with_tables` returns a new bundle with some tables replaced,
    which is how batch operators hand their new state to the next step.
    """

    def __init__(self, loader: Callable[[str], DataFrame] | None = None,
                 **frames: DataFrame) -> None:
        self._loader = loader
        self._frames: dict[str, DataFrame] = dict(frames)

    def get(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self._loader is None or name not in SCHEMAS:
                raise KeyError(f"no table {name!r} in this bundle")
            self._frames[name] = self._loader(name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self.get(name)

    def with_tables(self, **changed: DataFrame) -> "Tables":
        return Tables(self._loader, **{**self._frames, **changed})

    def has(self, name: str) -> bool:
        return name in self._frames or (self._loader is not None and name in STORED_TABLES)

    @property
    def spark(self) -> SparkSession:
        for frame in self._frames.values():
            return frame.sparkSession
        return SparkSession.active()


def load_tables(spark: SparkSession, path: str, fmt: str = "parquet") -> Tables:
    """Typed scans of the stored tables under ``path`` (one ``<table>.<fmt>`` each), opened lazily."""
    return Tables(lambda name: read_table(spark, path, name, fmt))


@dataclass(frozen=True)
class Change:
    """The result of a batch: one outcome row per command plus the tables it changed.

    ``tables`` is the whole bundle after the batch; ``changed`` names the tables
    that differ from the input, which is what a writer persists.
    ``notifications`` holds the messages the batch sends, if any.  Jobs whose
    outcome is a table state keep their per-request decisions in ``decisions``.
    ``seat_events`` tells which seat unit was taken or freed by which request.
    ``rows`` holds, per table, only the rows that the batch wrote or removed (``gone``), for writers that
    don't store whole tables.
    """

    outcomes: DataFrame
    tables: Tables
    changed: tuple[str, ...] = ()
    notifications: DataFrame | None = None
    decisions: DataFrame | None = None
    seat_events: DataFrame | None = None
    rows: dict[str, DataFrame] | None = None
