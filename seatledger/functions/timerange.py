"""Inclusive, optional time ranges given as RFC 3339 text or datetimes."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Date, 'T' (or space), time with optional fraction, and a 'Z' or numeric offset.
_RFC3339 = re.compile(
    r"^\d{4}-\d{2}-\d{2}[Tt ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?([Zz]|[+-]\d{2}:\d{2})$"
)


class BadBound(ValueError):
    """A range bound that is not RFC 3339 with a time and an offset."""


def parse_bound(value) -> dt.datetime | None:
    """Turn a bound into an aware UTC datetime; ``None`` stays ``None``."""
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            raise BadBound(f"datetime bound without a time zone: {value!r}")
        return value.astimezone(dt.timezone.utc)
    if not isinstance(value, str) or not _RFC3339.match(value):
        raise BadBound(f"not an RFC 3339 time: {value!r}")
    text = value.replace("z", "Z").replace("t", "T")
    frac = re.search(r"\.(\d+)", text)
    if frac and len(frac.group(1)) > 6:
        text = text.replace(frac.group(0), "." + frac.group(1)[:6])
    try:
        parsed = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError as exc:
        raise BadBound(f"not an RFC 3339 time: {value!r}") from exc
    return parsed.astimezone(dt.timezone.utc)


def rfc3339(value: dt.datetime | None) -> str | None:
    """UTC text used in report payloads: seconds, a fraction only when there is one, then 'Z'."""
    if value is None:
        return None
    text = value.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S")
    if value.microsecond:
        text += ("." + f"{value.microsecond:06d}").rstrip("0")
    return text + "Z"


def in_range(column: Column, start=None, end=None) -> Column:
    """``start <= column <= end``; missing bounds are no limit."""
    lo, hi = parse_bound(start), parse_bound(end)
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (column >= F.lit(lo))
    if hi is not None:
        cond = cond & (column <= F.lit(hi))
    return cond


def within_range(df: DataFrame, start=None, end=None, column: str = "created_at") -> DataFrame:
    """Rows whose ``column`` lies in the inclusive range; one filter per bound given.

    The filters are plain comparisons on the stored column, so they reach the
    Parquet scan as pushed filters.
    """
    lo, hi = parse_bound(start), parse_bound(end)
    if lo is not None:
        df = df.filter(F.col(column) >= F.lit(lo))
    if hi is not None:
        df = df.filter(F.col(column) <= F.lit(hi))
    return df


def utc_wall_clock(ts: Column) -> Column:
    """The timestamp shifted so that formatting or truncating it shows UTC, whatever the session zone."""
    return F.to_utc_timestamp(ts, F.current_timezone())


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.to_date(utc_wall_clock(ts))
