"""Lift older extracts to the current schema.

The operational schema grew by additive migrations.  An extract taken before
a migration lacks that migration's columns; :func:`evolve_schema` adds them
with the defaults the migrations declare, keeping every present column and
every row as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatledger.schema import SCHEMAS

# Defaults of the columns added after the first schema version.
ADDED_DEFAULTS: dict[str, dict[str, object]] = {
    "flights": {"origin": "", "destination": "", "departure_time": None, "arrival_time": None,
                "is_completed": False, "completed_at": None},
    "passengers": {"last_name": "", "contact_number": ""},
    "users": {"role": "agent", "passenger_id": None},
    "reports": {"payload": None},
}


def evolve_schema(df: DataFrame, table: str) -> DataFrame:
    """Return ``df`` with the declared columns of ``table`` in order, missing ones filled with defaults."""
    declared = SCHEMAS[table]
    present = set(df.columns)
    defaults = ADDED_DEFAULTS.get(table, {})
    columns = []
    for field in declared.fields:
        if field.name in present:
            columns.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            columns.append(F.lit(defaults.get(field.name)).cast(field.dataType).alias(field.name))
    return df.select(*columns)
