"""Dealing rows out by key so that a task's memory does not grow with the table.

Spark puts shuffled parts together by their compressed size.  Ids compress to a few bytes, so that one task can get
many millions of them, which take far more memory once they are sorted or hashed.  Jobs that look at little but
ids therefore say how many parts they need, and Spark leaves that number alone.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame

ROWS_PER_PART = 500_000


def parts_for(*tables: DataFrame) -> int:
    """How many parts keep the largest of ``tables`` at about ``ROWS_PER_PART`` rows each."""
    return max(1, *(ceil(table.count() / ROWS_PER_PART) for table in tables))
